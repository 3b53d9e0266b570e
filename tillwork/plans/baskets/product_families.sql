WITH RECURSIVE
${basket_pairs},
links AS MATERIALIZED (
    SELECT a, b
    FROM pairs JOIN singles x ON x.barcode_number = a JOIN singles y ON y.barcode_number = b
    WHERE pair_count >= 3 AND pair_count * 20 >= x.basket_count + y.basket_count - pair_count
),
reached AS (
    SELECT barcode_number, barcode_number AS other FROM product
    UNION
    SELECT barcode_number, b FROM reached JOIN links ON a = other
)
SELECT barcode_number, min(other) AS family_id, count(*) AS family_size,
       (SELECT count(*) FROM links WHERE a = barcode_number) AS link_count
FROM reached
GROUP BY barcode_number
