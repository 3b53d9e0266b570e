SELECT winner, loser, (
    SELECT count(*) FROM (
        SELECT store_id FROM sale_detail JOIN sale USING (sale_id) JOIN product USING (barcode_number)
        GROUP BY store_id
        HAVING sum(if(contains(product_name, winner), quantity, 0))
               > sum(if(contains(product_name, loser), quantity, 0))
    )
) AS store_count
FROM (VALUES ('도란', '하늬콜라'), ('펩시', '코카콜라')) texts (winner, loser)
