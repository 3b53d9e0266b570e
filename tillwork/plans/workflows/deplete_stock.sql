WITH RECURSIVE
${allocated_entries}
SELECT store_id, barcode_number, store_inventory.stock_quantity AS stock_before,
       coalesce(min(stock_after), store_inventory.stock_quantity) AS stock_after
FROM store_inventory LEFT JOIN admitted USING (store_id, barcode_number)
GROUP BY store_id, barcode_number, store_inventory.stock_quantity
