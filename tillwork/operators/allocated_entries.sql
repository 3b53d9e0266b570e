${typed_requests},
-- allocated: every cart entry with its outcome, found by stepping through each shelf's queue.
priced AS (
    SELECT entries.*, stock_quantity, selling_price AS unit_price,
           CASE WHEN store.store_id IS NULL THEN 'unknown_store'
                WHEN stock_quantity IS NULL THEN 'not_stocked'
                WHEN quantity IS NULL THEN 'bad_quantity'
                ELSE 'priced' END AS outcome
    FROM entries
    LEFT JOIN store_inventory USING (store_id, barcode_number)
    LEFT JOIN store ON store.store_id = entries.store_id
    WHERE kind = 'sale'
),
queue AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY store_id, barcode_number ORDER BY request_id, line_no) AS turn
    FROM priced
    WHERE outcome = 'priced'
),
remaining AS (
    SELECT store_id, barcode_number, turn, stock_quantity AS stock FROM queue WHERE turn = 1
    UNION ALL
    SELECT store_id, barcode_number, turn + 1, if(quantity <= stock, stock - quantity, stock)
    FROM remaining JOIN queue USING (store_id, barcode_number, turn)
),
allocated AS (
    SELECT * REPLACE (if(quantity <= stock, 'admitted', 'insufficient_stock') AS outcome),
           if(quantity <= stock, stock - quantity, stock) AS stock_after
    FROM queue JOIN remaining USING (store_id, barcode_number, turn)
    UNION ALL BY NAME
    SELECT * FROM priced WHERE outcome <> 'priced'
),
admitted AS (SELECT * FROM allocated WHERE outcome = 'admitted')
