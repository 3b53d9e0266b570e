SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY sale_date DESC, sale_id DESC) AS history_no,
       sale_id, store_id, sale_date, total_amount
FROM sale
WHERE customer_id IS NOT NULL
