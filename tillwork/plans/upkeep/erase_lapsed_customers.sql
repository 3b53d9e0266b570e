SELECT * REPLACE (if(anonymised, NULL, customer_id) AS customer_id)
FROM (
    SELECT *, customer_id IS NOT NULL AND max(sale_date) OVER (PARTITION BY customer_id) < '2025-04-01' AS anonymised
    FROM sale
)
