WITH
${unfolded_lists},
deliveries AS (
    SELECT store_id, barcode_number, receipt_id, supplied_at, supplied_quantity
    FROM receipt_lines JOIN purchase_order USING (order_id)
    UNION ALL
    SELECT store_id, barcode_number, NULL, NULL, stock_quantity FROM store_inventory
),
lots AS (
    SELECT *, row_number() OVER newest AS lot_no,
           least(supplied_quantity, stock_quantity - sum(supplied_quantity) OVER newest + supplied_quantity) AS units
    FROM deliveries JOIN store_inventory USING (store_id, barcode_number)
    WINDOW newest AS (PARTITION BY store_id, barcode_number ORDER BY supplied_at DESC NULLS LAST, receipt_id DESC)
)
SELECT store_id, barcode_number, lot_no, receipt_id, units::BIGINT AS remaining_units,
       DATE '2025-07-01' - supplied_at::DATE AS age_days, (units * selling_price)::BIGINT AS stock_value
FROM lots
WHERE units > 0
