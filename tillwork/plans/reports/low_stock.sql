SELECT store_id, city, barcode_number, product_name, stock_quantity
FROM store_inventory JOIN store USING (store_id) JOIN product USING (barcode_number)
WHERE stock_quantity <= 10
ORDER BY stock_quantity, store_id, barcode_number
