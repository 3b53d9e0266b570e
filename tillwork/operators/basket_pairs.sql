-- pairs: every ordered pair of different barcodes, with the number of baskets that hold both.
pairs AS (
    SELECT x.barcode_number AS a, y.barcode_number AS b, count(*) AS pair_count
    FROM sale_detail x JOIN sale_detail y ON x.sale_id = y.sale_id AND x.barcode_number <> y.barcode_number
    GROUP BY ALL
),
singles AS (SELECT barcode_number, count(*) AS basket_count FROM sale_detail GROUP BY ALL)
