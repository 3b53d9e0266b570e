WITH
${basket_pairs}
SELECT a AS antecedent, b AS consequent, pair_count,
       pair_count / (SELECT count(DISTINCT sale_id) FROM sale_detail) AS support,
       pair_count / x.basket_count AS confidence,
       confidence / (y.basket_count / (SELECT count(DISTINCT sale_id) FROM sale_detail)) AS lift
FROM pairs JOIN singles x ON x.barcode_number = a JOIN singles y ON y.barcode_number = b
WHERE pair_count >= 5
