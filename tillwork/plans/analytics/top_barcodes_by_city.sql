SELECT *, row_number() OVER (PARTITION BY city ORDER BY total_qty DESC, barcode_number) AS rank_in_city
FROM (
    SELECT city, barcode_number, product_name, sum(quantity)::BIGINT AS total_qty
    FROM sale_detail JOIN sale USING (sale_id) JOIN product USING (barcode_number) JOIN store USING (store_id)
    GROUP BY ALL
)
QUALIFY rank_in_city <= 20
ORDER BY city, rank_in_city
