SELECT store_id, state, city, sum(total_amount)::BIGINT AS total_sales, count(*) AS sale_count
FROM sale JOIN store USING (store_id)
GROUP BY ALL
ORDER BY total_sales DESC, store_id LIMIT 5
