SELECT store_id, sale_date::DATE AS sale_day, count(*) AS sale_count, count(*) - count(customer_id) AS anonymous_count,
       sum(total_amount)::BIGINT AS total_sales, max(sale_date) AS last_sale_at
FROM sale
GROUP BY store_id, sale_day
