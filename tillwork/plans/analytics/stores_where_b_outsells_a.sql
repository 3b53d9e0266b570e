WITH sold AS (
    SELECT store_id, quantity,
           translate(product_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM sale_detail JOIN sale USING (sale_id) JOIN product USING (barcode_number)
)
SELECT product_a, product_b, (
    SELECT count(*) FROM (
        SELECT store_id FROM sold GROUP BY store_id
        HAVING sum(if(folded LIKE '%' || product_b || '%', quantity, 0))
               > sum(if(folded LIKE '%' || product_a || '%', quantity, 0))
    )
) AS store_count
FROM (VALUES ('하늬콜라', '도란콜라'), ('도란콜라', '하늬콜라'), ('lite', 'm_x'), ('코카콜라', '펩시콜라')) texts (product_a, product_b)
