WITH
${typed_requests}
SELECT * EXCLUDE (brand_id) FROM product SEMI JOIN entries USING (barcode_number)
