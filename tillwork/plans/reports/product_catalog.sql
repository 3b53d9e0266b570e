SELECT * EXCLUDE (brand_id) FROM product
ORDER BY product_name, barcode_number
