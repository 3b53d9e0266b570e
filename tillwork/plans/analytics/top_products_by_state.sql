SELECT state,
       row_number() OVER (PARTITION BY state ORDER BY total_quantity DESC, total_sales DESC, product_name) AS ranking,
       product_name, total_quantity, total_sales
FROM (
    SELECT state, product_name, sum(quantity)::BIGINT AS total_quantity,
           sum(quantity * unit_price)::BIGINT AS total_sales
    FROM sale_detail JOIN sale USING (sale_id) JOIN product USING (barcode_number) JOIN store USING (store_id)
    GROUP BY ALL
)
QUALIFY ranking <= 20
ORDER BY state, ranking
