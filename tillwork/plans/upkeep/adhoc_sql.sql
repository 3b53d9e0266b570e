WITH
${unfolded_lists}
SELECT 1::BIGINT AS statement_no, 'ok' AS status, count(*) AS row_count
FROM customer_account
WHERE is_member AND point >= 1000
UNION ALL
SELECT 2, 'ok', count(DISTINCT (store_id, customer_id))
FROM sale
WHERE sale_id IN (SELECT sale_id FROM sale_detail GROUP BY sale_id HAVING sum(quantity) > 10)
UNION ALL SELECT unnest([3, 4, 6]), 'refused', NULL
UNION ALL SELECT 5, 'error', NULL
UNION ALL SELECT 7, 'ok', count(*) FROM sale
UNION ALL SELECT 8, 'ok', count(DISTINCT barcode_number) FROM order_lines
