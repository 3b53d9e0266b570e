SELECT barcode_number,
       unnest(CASE WHEN regexp_matches(product_name, '콜라|사이다|생수') THEN [2, 3]
                   WHEN contains(product_name, '티슈') THEN [4, 3]
                   ELSE [1, 3] END)::BIGINT AS supplier_id
FROM product
