SELECT sale_month,
       CASE WHEN store_id IS NOT NULL THEN 'store' WHEN city IS NOT NULL THEN 'city'
            WHEN state IS NOT NULL THEN 'state' ELSE 'chain' END AS area_level,
       state, city, store_id, count(*) AS sale_count, sum(total_amount)::BIGINT AS total_sales,
       count(DISTINCT customer_id) AS customer_count, avg(total_amount) AS average_sale
FROM (SELECT *, date_trunc('month', sale_date)::DATE AS sale_month FROM sale JOIN store USING (store_id))
GROUP BY sale_month, ROLLUP (state, city, store_id)
