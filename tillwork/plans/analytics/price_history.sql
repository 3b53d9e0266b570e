WITH lines AS (
    SELECT *, row_number() OVER (PARTITION BY store_id, barcode_number ORDER BY sale_date, sale_id) AS turn,
           row_number() OVER (PARTITION BY store_id, barcode_number, unit_price ORDER BY sale_date, sale_id)
               AS price_turn
    FROM sale_detail JOIN sale USING (sale_id)
)
SELECT store_id, barcode_number, row_number() OVER shelf AS period_no, unit_price, min(sale_date) AS valid_from,
       lead(min(sale_date)) OVER shelf AS valid_to, sum(quantity)::BIGINT AS total_quantity
FROM lines
GROUP BY store_id, barcode_number, unit_price, turn - price_turn
WINDOW shelf AS (PARTITION BY store_id, barcode_number ORDER BY min(turn))
