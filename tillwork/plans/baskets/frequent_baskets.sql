WITH RECURSIVE occurrences AS (
    SELECT sale_id, barcode_number AS barcodes, barcode_number AS largest, 1::BIGINT AS set_size,
           (SELECT count(DISTINCT sale_id) FROM sale_detail) AS baskets
    FROM sale_detail
    UNION ALL
    SELECT sale_id, barcodes || ',' || barcode_number, barcode_number, set_size + 1, baskets
    FROM occurrences JOIN sale_detail USING (sale_id)
    WHERE barcode_number > largest
    QUALIFY count(*) OVER (PARTITION BY barcodes, barcode_number) >= greatest(5, baskets / 5000)
)
SELECT barcodes, set_size, count(*) AS basket_count, count(*) / max(baskets) AS support
FROM occurrences
WHERE set_size > 1
GROUP BY barcodes, set_size
