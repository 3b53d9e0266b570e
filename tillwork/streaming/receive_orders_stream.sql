WITH
${typed_requests},
${accepted_receipts}
SELECT receipt_id, barcode_number, request_id, order_id, supplied_quantity,
       (stock_quantity
        + sum(supplied_quantity) OVER (PARTITION BY store_id, barcode_number ORDER BY request_id))::BIGINT
           AS stock_after
FROM delivered
