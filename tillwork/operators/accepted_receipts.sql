-- delivered: the lines of the receipt requests that close an order. oversized: the requests refused as too large.
-- Needs typed_requests. Deliveries that overflow a shelf only together are beyond this SQL.
claimed AS (
    SELECT request_id, order_id, store_id, barcode_number, stock_quantity,
           coalesce(quantity, order_quantity) AS supplied_quantity
    FROM (
        SELECT request_id, order_id, purchase_order.store_id, unnest(details, recursive := true)
        FROM requests JOIN purchase_order USING (order_id, supplier_id) ANTI JOIN supply_record USING (order_id)
        WHERE kind = 'receipt'
    )
    LEFT JOIN (
        SELECT request_id, barcode_number, quantity FROM entries
        QUALIFY line_no = min(line_no) OVER (PARTITION BY request_id, barcode_number)
    ) USING (request_id, barcode_number)
    LEFT JOIN store_inventory USING (store_id, barcode_number)
),
claims AS (
    SELECT *, min(request_id) FILTER (largest <= 9223372036854775807) OVER (PARTITION BY order_id) AS winner
    FROM (
        SELECT request_id, order_id,
               greatest(sum(supplied_quantity), max(stock_quantity::HUGEINT + supplied_quantity)) AS largest
        FROM claimed
        GROUP BY ALL
    )
),
oversized AS (SELECT request_id, true AS too_large FROM claims WHERE winner IS NULL OR request_id < winner),
delivered AS (
    SELECT (SELECT coalesce(max(receipt_id), 0) FROM supply_record) + dense_rank() OVER (ORDER BY request_id)
               AS receipt_id, *
    FROM claimed
    WHERE request_id IN (SELECT winner FROM claims)
)
