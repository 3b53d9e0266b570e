WITH
${typed_requests},
${accepted_receipts},
received AS (
    SELECT request_id, receipt_id, count(*) AS line_count, sum(supplied_quantity)::BIGINT AS supplied_units,
           sum(if(stock_quantity IS NULL, 0, supplied_quantity))::BIGINT AS restocked_units
    FROM delivered
    GROUP BY ALL
),
empty_orders AS (
    SELECT order_id, supplier_id, true AS is_empty
    FROM purchase_order ANTI JOIN supply_record USING (order_id)
    WHERE len(details) = 0
)
SELECT request_id,
       CASE WHEN supplier_name IS NULL THEN 'unknown_supplier' WHEN receipt_id IS NOT NULL THEN 'received'
            WHEN is_empty THEN 'no_lines' WHEN too_large THEN 'too_large' ELSE 'not_receivable' END AS outcome,
       receipt_id, line_count, supplied_units, restocked_units
FROM requests
LEFT JOIN supplier_catalog USING (supplier_id)
LEFT JOIN empty_orders USING (order_id, supplier_id)
LEFT JOIN received USING (request_id)
LEFT JOIN oversized USING (request_id)
WHERE kind = 'receipt'
