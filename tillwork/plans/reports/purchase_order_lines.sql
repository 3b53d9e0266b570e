WITH
${unfolded_lists}
SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY product_name, barcode_number) AS line_no,
       barcode_number, product_name, order_quantity
FROM order_lines JOIN product USING (barcode_number)
