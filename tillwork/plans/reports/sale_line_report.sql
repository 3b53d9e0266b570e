SELECT sale_id, row_number() OVER (PARTITION BY sale_id ORDER BY product_name, barcode_number) AS line_no,
       product_name, quantity, unit_price, quantity * unit_price AS subtotal
FROM sale_detail JOIN product USING (barcode_number)
