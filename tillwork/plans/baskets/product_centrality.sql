WITH RECURSIVE
${basket_pairs},
edges AS MATERIALIZED (SELECT a, b, pair_count / sum(pair_count) OVER (PARTITION BY a) AS portion FROM pairs),
nodes AS MATERIALIZED (SELECT a AS barcode_number, sum(pair_count)::BIGINT AS total_weight FROM pairs GROUP BY a),
scores AS (
    SELECT 0 AS iteration, barcode_number, 1 / (SELECT count(*) FROM nodes) AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, b, 0.15::DOUBLE / (SELECT count(*) FROM nodes) + 0.85 * sum(score * portion)
    FROM scores JOIN edges ON a = barcode_number
    WHERE iteration < 20
    GROUP BY iteration, b
)
SELECT barcode_number, total_weight, score FROM nodes JOIN scores USING (barcode_number) WHERE iteration = 20
