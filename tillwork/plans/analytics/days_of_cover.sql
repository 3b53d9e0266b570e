WITH
${unfolded_lists},
pending AS (SELECT store_id, barcode_number, sum(order_quantity) AS ordered FROM pending_lines GROUP BY ALL),
sold AS (
    SELECT store_id, barcode_number, max(sale_date) AS last_sold_at,
           sum(quantity) FILTER (sale_date::DATE > (SELECT max(sale_date)::DATE - 28 FROM sale)) AS recent
    FROM sale_detail JOIN sale USING (sale_id)
    GROUP BY store_id, barcode_number
)
SELECT store_id, barcode_number, stock_quantity, coalesce(ordered, 0)::BIGINT AS pending_units,
       coalesce(recent, 0)::BIGINT AS recent_units, (stock_quantity + pending_units) * 28 / recent AS cover_days,
       last_sold_at
FROM store_inventory LEFT JOIN pending USING (store_id, barcode_number) LEFT JOIN sold USING (store_id, barcode_number)
