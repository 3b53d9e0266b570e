WITH
${unfolded_lists},
sales AS (FROM sale WHERE sale_date >= '2025-04-01'),
sold AS (FROM sale_detail SEMI JOIN sales USING (sale_id)),
orders AS (FROM purchase_order WHERE order_date >= '2025-04-01'),
ordered AS (FROM order_lines SEMI JOIN orders USING (order_id)),
receipts AS (FROM supply_record SEMI JOIN orders USING (order_id)),
received AS (FROM receipt_lines SEMI JOIN orders USING (order_id)),
members AS (FROM customer_account WHERE is_member),
categories AS (FROM product_type WHERE parent_type_id IS NOT NULL),
stores AS (SELECT store_id FROM sales UNION SELECT store_id FROM orders),
shelves AS (FROM store_inventory SEMI JOIN stores USING (store_id)),
suppliers AS (SELECT supplier_id FROM orders UNION SELECT supplier_id FROM receipts),
products AS (
    SELECT barcode_number FROM shelves UNION SELECT barcode_number FROM sold
    UNION SELECT barcode_number FROM ordered UNION SELECT barcode_number FROM received
),
remaining (table_name, rows_after, rows_nulled) AS (
    SELECT 'store', count(*), 0 FROM stores
    UNION ALL SELECT 'brand', count(DISTINCT brand_id), 0 FROM product SEMI JOIN products USING (barcode_number)
    UNION ALL SELECT 'product', count(*), 0 FROM products
    UNION ALL SELECT 'product_type', count(*), count(*) FILTER (parent_type_id NOT IN (SELECT type_id FROM categories))
              FROM categories
    UNION ALL SELECT 'product_type_assignment', count(*), 0
              FROM assignments SEMI JOIN products USING (barcode_number) SEMI JOIN categories USING (type_id)
    UNION ALL SELECT 'store_inventory', count(*), 0 FROM shelves
    UNION ALL SELECT 'customer', count(*), 0 FROM members
    UNION ALL SELECT 'member', count(*), 0 FROM members
    UNION ALL SELECT 'non_member', count(*), 0 FROM members WHERE is_non_member
    UNION ALL SELECT 'sale', count(*), count(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM members))
              FROM sales
    UNION ALL SELECT 'sale_detail', count(*), 0 FROM sold
    UNION ALL SELECT 'supplier', count(*), 0 FROM suppliers
    UNION ALL SELECT 'product_supplier', count(*), 0
              FROM offers SEMI JOIN products USING (barcode_number) SEMI JOIN suppliers USING (supplier_id)
    UNION ALL SELECT 'purchase_order', count(*), 0 FROM orders
    UNION ALL SELECT 'purchase_order_detail', count(*), 0 FROM ordered
    UNION ALL SELECT 'supply_record', count(*), 0 FROM receipts
    UNION ALL SELECT 'supply_record_detail', count(*), 0 FROM received
)
SELECT table_name, row_count AS rows_before, row_count - rows_after AS rows_deleted, rows_nulled,
       if(table_name IN ('store', 'supplier', 'product', 'brand'), rows_after, 0) AS rows_refused, rows_after
FROM remaining JOIN (
${table_row_counts}
) USING (table_name)
