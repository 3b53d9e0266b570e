SELECT barcode_number, count(*) AS line_count, count(DISTINCT unit_price) AS price_count,
       round(regr_slope(ln(quantity), ln(unit_price)), 6) + 0 AS elasticity,
       round(regr_intercept(ln(quantity), ln(unit_price)), 6) + 0 AS intercept
FROM sale_detail
WHERE quantity > 0 AND unit_price > 0
GROUP BY barcode_number
HAVING line_count >= 30 AND price_count > 1
