SELECT store_id, state, city, product_name, stock_quantity, selling_price
FROM store_inventory JOIN store USING (store_id) JOIN product USING (barcode_number)
