SELECT *,
       1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY sale_count) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER () AS spend_score
FROM (
    SELECT customer_id, (SELECT max(sale_date)::DATE FROM sale) - max(sale_date)::DATE AS recency_days,
           count(*) AS sale_count, sum(total_amount)::BIGINT AS total_spent
    FROM sale
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
