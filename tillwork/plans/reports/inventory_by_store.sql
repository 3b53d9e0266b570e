SELECT store_id, row_number() OVER (PARTITION BY store_id ORDER BY product_name, barcode_number) AS line_no,
       barcode_number, product_name, stock_quantity, selling_price
FROM store_inventory JOIN product USING (barcode_number)
