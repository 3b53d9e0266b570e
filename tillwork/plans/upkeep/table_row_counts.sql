WITH
${unfolded_lists}
SELECT 'store' AS table_name, count(*) AS row_count FROM store
UNION ALL SELECT 'brand', count(DISTINCT (brand_id, brand_name)) FROM product
UNION ALL SELECT 'product', count(*) FROM product
UNION ALL SELECT 'product_type', count(*) FROM product_type
UNION ALL SELECT 'product_type_assignment', count(*) FROM assignments
UNION ALL SELECT 'store_inventory', count(*) FROM store_inventory
UNION ALL SELECT 'customer', count(*) FROM customer_account
UNION ALL SELECT 'member', count(*) FROM customer_account WHERE is_member
UNION ALL SELECT 'non_member', count(*) FROM customer_account WHERE is_non_member
UNION ALL SELECT 'sale', count(*) FROM sale
UNION ALL SELECT 'sale_detail', count(*) FROM sale_detail
UNION ALL SELECT 'supplier', count(*) FROM supplier_catalog
UNION ALL SELECT 'product_supplier', count(*) FROM offers
UNION ALL SELECT 'purchase_order', count(*) FROM purchase_order
UNION ALL SELECT 'purchase_order_detail', count(*) FROM order_lines
UNION ALL SELECT 'supply_record', count(*) FROM supply_record
UNION ALL SELECT 'supply_record_detail', count(*) FROM receipt_lines
