WITH
${unfolded_lists},
-- The n-th spare unit of a product in a city goes to where its n-th unit is missing.
spare AS (
    SELECT state, city, barcode_number, store_id AS from_store_id,
           row_number() OVER (PARTITION BY state, city, barcode_number ORDER BY stock_quantity DESC, store_id) AS n
    FROM (SELECT *, unnest(range(40, stock_quantity)) FROM store_inventory) JOIN store USING (store_id)
),
missing AS (
    SELECT state, city, barcode_number, store_id AS to_store_id,
           row_number() OVER (PARTITION BY state, city, barcode_number ORDER BY stock_quantity, store_id) AS n
    FROM (SELECT *, unnest(range(stock_quantity, 40)) FROM store_inventory WHERE stock_quantity <= 10)
    JOIN store USING (store_id)
    ANTI JOIN pending_lines USING (store_id, barcode_number)
)
SELECT barcode_number, from_store_id, to_store_id, count(*) AS units
FROM spare JOIN missing USING (state, city, barcode_number, n)
GROUP BY ALL
