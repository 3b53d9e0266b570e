WITH
${unfolded_lists},
daily AS (
    SELECT store_id, barcode_number, stock_quantity, day, coalesce(sum(quantity), 0) AS units
    FROM (SELECT *, (SELECT max(sale_date)::DATE FROM sale) - unnest(range(28))::INT AS day FROM store_inventory)
    LEFT JOIN (SELECT *, sale_date::DATE AS day FROM sale JOIN sale_detail USING (sale_id))
        USING (store_id, barcode_number, day)
    GROUP BY ALL
),
sources AS (
    SELECT barcode_number, first(supplier_id ORDER BY supply_price, supplier_id) AS supplier_id FROM offers GROUP BY ALL
),
lead_times AS (
    SELECT supplier_id, avg(epoch(arrived_at - order_date)) / 86400 AS lead_days
    FROM purchase_order
    JOIN (SELECT order_id, min(supplied_at) AS arrived_at FROM supply_record GROUP BY ALL) USING (order_id)
    WHERE arrived_at >= order_date
    GROUP BY supplier_id
)
SELECT store_id, barcode_number, stock_quantity, supplier_id, lead_days, avg(units) AS daily_units,
       avg(units) * lead_days + 1.65 * stddev_pop(units) * sqrt(lead_days) AS reorder_point
FROM daily LEFT JOIN sources USING (barcode_number) LEFT JOIN lead_times USING (supplier_id)
GROUP BY store_id, barcode_number, stock_quantity, supplier_id, lead_days
