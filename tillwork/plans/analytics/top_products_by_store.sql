SELECT store_id, city,
       row_number() OVER (PARTITION BY store_id ORDER BY total_quantity DESC, total_sales DESC, product_name)
           AS ranking,
       product_name, total_quantity, total_sales
FROM (
    SELECT store_id, product_name, sum(quantity)::BIGINT AS total_quantity,
           sum(quantity * unit_price)::BIGINT AS total_sales
    FROM sale_detail JOIN sale USING (sale_id) JOIN product USING (barcode_number)
    GROUP BY ALL
) JOIN store USING (store_id)
QUALIFY ranking <= 20
ORDER BY store_id, ranking
