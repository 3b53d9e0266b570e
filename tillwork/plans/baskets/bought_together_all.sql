WITH named AS (
    SELECT sale_id, product_name, sum(quantity) AS units
    FROM sale_detail JOIN product USING (barcode_number)
    GROUP BY ALL
)
SELECT product_name,
       row_number() OVER (PARTITION BY product_name ORDER BY together_sale_count DESC, total_quantity DESC, other_name)
           AS ranking,
       other_name, together_sale_count, total_quantity
FROM (
    SELECT x.product_name, y.product_name AS other_name, count(*) AS together_sale_count,
           sum(y.units)::BIGINT AS total_quantity
    FROM named x JOIN named y ON x.sale_id = y.sale_id AND x.product_name <> y.product_name
    GROUP BY ALL
)
QUALIFY ranking <= 3
