WITH
${unfolded_lists},
movements AS (
    SELECT store_id, barcode_number, sale_date::DATE AS movement_day, quantity AS sold, 0 AS received
    FROM sale_detail JOIN sale USING (sale_id)
    UNION ALL
    SELECT store_id, barcode_number, supplied_at::DATE, 0, supplied_quantity
    FROM receipt_lines JOIN purchase_order USING (order_id)
),
daily AS (
    SELECT store_id, barcode_number, movement_day, sum(sold)::BIGINT AS sold_units,
           sum(received)::BIGINT AS received_units
    FROM movements
    GROUP BY ALL
)
SELECT daily.*, (stock_quantity + coalesce(sum(sold_units - received_units) OVER later, 0))::BIGINT AS closing_stock
FROM daily JOIN store_inventory USING (store_id, barcode_number)
WINDOW later AS (
    PARTITION BY store_id, barcode_number ORDER BY movement_day ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
)
