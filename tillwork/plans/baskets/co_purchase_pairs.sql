WITH
${basket_pairs}
SELECT barcode_number, product_name, sum(pair_count)::BIGINT AS co_purchase_count
FROM pairs JOIN product ON barcode_number = b
WHERE a IN (SELECT barcode_number FROM product WHERE contains(product_name, '우유'))
GROUP BY ALL
ORDER BY co_purchase_count DESC, barcode_number LIMIT 3
