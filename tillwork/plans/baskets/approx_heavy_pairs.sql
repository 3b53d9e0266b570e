WITH
${basket_pairs}
SELECT a AS barcode_a, b AS barcode_b, pair_count, (sum(pair_count) OVER ())::BIGINT AS total_pairs
FROM pairs
WHERE a < b
QUALIFY pair_count * 5000 >= total_pairs
