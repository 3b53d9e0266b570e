WITH
${unfolded_lists}
SELECT store_id, barcode_number, product_name, stock_quantity
FROM store_inventory JOIN product USING (barcode_number) ANTI JOIN pending_lines USING (store_id, barcode_number)
WHERE stock_quantity <= 10
ORDER BY store_id, stock_quantity, barcode_number
