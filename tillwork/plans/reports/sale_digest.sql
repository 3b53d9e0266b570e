SELECT sale.*, count(barcode_number) AS line_count, coalesce(sum(quantity * unit_price), 0)::BIGINT AS line_total,
       min(barcode_number) AS first_barcode, arg_min(product_name, barcode_number) AS first_product
FROM sale LEFT JOIN sale_detail USING (sale_id) LEFT JOIN product USING (barcode_number)
GROUP BY ALL
