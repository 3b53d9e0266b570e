SELECT search_text, product.* EXCLUDE (brand_id)
FROM (SELECT unnest(['zelvoq', 'élvuna', 'Z_L', '0%u', 'q\O', '서리', '']) AS search_text)
JOIN product ON translate(brand_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                LIKE '%' || lower(search_text) || '%'
ORDER BY search_text, product_name, barcode_number
