SELECT product_name, count(DISTINCT sale_id) AS together_sale_count, sum(quantity)::BIGINT AS total_quantity
FROM (
    SELECT *, contains(product_name, '우유') AS is_milk
    FROM sale_detail JOIN product USING (barcode_number)
    QUALIFY bool_or(is_milk) OVER (PARTITION BY sale_id) AND NOT is_milk
)
GROUP BY ALL
ORDER BY together_sale_count DESC, total_quantity DESC, product_name LIMIT 3
