SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY total_qty DESC, barcode_number) AS rank_in_store
FROM (
    SELECT store_id, barcode_number, product_name, sum(quantity)::BIGINT AS total_qty
    FROM sale_detail JOIN sale USING (sale_id) JOIN product USING (barcode_number)
    GROUP BY ALL
)
QUALIFY rank_in_store <= 20
ORDER BY store_id, rank_in_store
