WITH
${unfolded_lists}
SELECT supplier_id, row_number() OVER (PARTITION BY supplier_id ORDER BY product_name, barcode_number) AS line_no,
       supplier_name, barcode_number, product_name, supply_price
FROM offers JOIN product USING (barcode_number)
