WITH
${unfolded_lists},
low AS (
    SELECT *, min(stock_quantity) OVER (PARTITION BY store_id, supplier_id) AS lowest
    FROM store_inventory
    JOIN product USING (barcode_number)
    LEFT JOIN (
        SELECT barcode_number, first(supplier_id ORDER BY supply_price, supplier_id) AS supplier_id
        FROM offers
        GROUP BY ALL
    ) USING (barcode_number)
    ANTI JOIN pending_lines USING (store_id, barcode_number)
    WHERE stock_quantity <= 10
)
SELECT store_id, barcode_number, product_name, stock_quantity, 'ordered' AS outcome, supplier_id,
       40 - stock_quantity AS order_quantity,
       (SELECT coalesce(max(order_id), 0) FROM purchase_order)
           + dense_rank() OVER (ORDER BY store_id, lowest, supplier_id) AS order_id
FROM low
WHERE supplier_id IS NOT NULL
UNION ALL
SELECT store_id, barcode_number, product_name, stock_quantity, 'no_supplier', NULL, NULL, NULL
FROM low
WHERE supplier_id IS NULL
