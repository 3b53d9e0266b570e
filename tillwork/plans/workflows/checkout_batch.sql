WITH RECURSIVE
${cart_buyers},
sold AS (
    SELECT request_id, customer_id, count(DISTINCT barcode_number) AS line_count,
           (SELECT coalesce(max(sale_id), 0) FROM sale) + row_number() OVER (ORDER BY request_id) AS sale_id,
           sum(quantity * unit_price)::BIGINT AS total_amount, if(is_member, total_amount // 100, 0) AS points_earned
    FROM admitted JOIN requests USING (request_id) LEFT JOIN buyers USING (phone)
    GROUP BY request_id, customer_id, is_member
)
SELECT request_id,
       CASE WHEN city IS NULL THEN 'unknown_store' WHEN sale_id IS NULL THEN 'empty_cart' ELSE 'sold' END AS outcome,
       sale_id, customer_id, line_count, total_amount, points_earned
FROM requests LEFT JOIN store USING (store_id) LEFT JOIN sold USING (request_id)
WHERE kind = 'sale'
