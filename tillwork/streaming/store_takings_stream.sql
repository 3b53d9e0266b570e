SELECT store_id, date_trunc('hour', sale_date) AS hour_start, count(*) AS sale_count,
       sum(total_amount)::BIGINT AS total_sales, sum(if(is_member, total_amount, 0))::BIGINT AS member_sales,
       max(total_amount) AS largest_sale
FROM sale LEFT JOIN customer_account USING (customer_id)
GROUP BY ALL
