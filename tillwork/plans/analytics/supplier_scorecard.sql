WITH
${unfolded_lists},
arrivals AS (SELECT order_id, min(supplied_at) AS arrived_at FROM supply_record GROUP BY ALL),
orders AS (
    SELECT supplier_id, count(*) AS order_count, count(*) - count(arrived_at) AS pending_count,
           avg(epoch(arrived_at - order_date) / 3600) FILTER (arrived_at >= order_date) AS mean_lead_hours
    FROM purchase_order LEFT JOIN arrivals USING (order_id)
    GROUP BY supplier_id
),
lines AS (
    SELECT supplier_id, order_id, barcode_number, order_quantity, coalesce(sum(supplied_quantity), 0) AS supplied
    FROM order_lines JOIN arrivals USING (order_id) LEFT JOIN receipt_lines USING (order_id, barcode_number)
    GROUP BY ALL
)
SELECT supplier_id, coalesce(order_count, 0) AS order_count, coalesce(pending_count, 0) AS pending_count,
       coalesce(sum(order_quantity), 0)::BIGINT AS ordered_units, coalesce(sum(supplied), 0)::BIGINT AS supplied_units,
       count(*) FILTER (supplied < order_quantity) AS short_lines,
       sum(least(supplied, order_quantity)) / nullif(sum(order_quantity), 0) AS fill_rate, mean_lead_hours
FROM supplier_catalog LEFT JOIN orders USING (supplier_id) LEFT JOIN lines USING (supplier_id)
GROUP BY ALL
