-- cells: one row per column of each readable row of the raw export, as text, with defaults applied.
model (table_name, place, column_name, kind, role, minimum, fallback, parent_table) AS (
    VALUES
    ('store', 1, 'store_id', 'number', 'key', NULL, NULL, NULL),
    ('store', 2, 'state', 'text', 'required', NULL, NULL, NULL),
    ('store', 3, 'city', 'text', 'required', NULL, NULL, NULL),
    ('store', 4, 'street_name', 'text', 'required', NULL, NULL, NULL),
    ('store', 5, 'street_number', 'text', 'required', NULL, NULL, NULL),
    ('store', 6, 'open_time', 'text', 'required', NULL, NULL, NULL),
    ('store', 7, 'close_time', 'text', 'required', NULL, NULL, NULL),
    ('brand', 1, 'brand_id', 'number', 'key', NULL, NULL, NULL),
    ('brand', 2, 'brand_name', 'text', 'unique', NULL, NULL, NULL),
    ('product', 1, 'barcode_number', 'text', 'key', NULL, NULL, NULL),
    ('product', 2, 'product_name', 'text', 'required', NULL, NULL, NULL),
    ('product', 3, 'specification', 'text', 'optional', NULL, NULL, NULL),
    ('product', 4, 'packaging', 'text', 'optional', NULL, NULL, NULL),
    ('product', 5, 'brand_id', 'number', 'required', NULL, NULL, 'brand'),
    ('product_type', 1, 'type_id', 'number', 'key', NULL, NULL, NULL),
    ('product_type', 2, 'type_name', 'text', 'required', NULL, NULL, NULL),
    ('product_type', 3, 'parent_type_id', 'number', 'optional', NULL, NULL, 'product_type'),
    ('product_type_assignment', 1, 'barcode_number', 'text', 'key', NULL, NULL, 'product'),
    ('product_type_assignment', 2, 'type_id', 'number', 'key', NULL, NULL, 'product_type'),
    ('store_inventory', 1, 'store_id', 'number', 'key', NULL, NULL, 'store'),
    ('store_inventory', 2, 'barcode_number', 'text', 'key', NULL, NULL, 'product'),
    ('store_inventory', 3, 'stock_quantity', 'number', 'required', 0, NULL, NULL),
    ('store_inventory', 4, 'selling_price', 'number', 'required', 0, NULL, NULL),
    ('customer', 1, 'customer_id', 'number', 'key', NULL, NULL, NULL),
    ('customer', 2, 'phone_number', 'text', 'unique', NULL, NULL, NULL),
    ('member', 1, 'customer_id', 'number', 'key', NULL, NULL, 'customer'),
    ('member', 2, 'member_name', 'text', 'required', NULL, NULL, NULL),
    ('member', 3, 'point', 'number', 'required', 0, '0', NULL),
    ('non_member', 1, 'customer_id', 'number', 'key', NULL, NULL, 'customer'),
    ('sale', 1, 'sale_id', 'number', 'key', NULL, NULL, NULL),
    ('sale', 2, 'store_id', 'number', 'required', NULL, NULL, 'store'),
    ('sale', 3, 'customer_id', 'number', 'optional', NULL, NULL, 'customer'),
    ('sale', 4, 'sale_date', 'time', 'required', NULL, '2025-07-01 00:00:00', NULL),
    ('sale', 5, 'total_amount', 'number', 'required', 0, '0', NULL),
    ('sale_detail', 1, 'sale_id', 'number', 'key', NULL, NULL, 'sale'),
    ('sale_detail', 2, 'barcode_number', 'text', 'key', NULL, NULL, 'product'),
    ('sale_detail', 3, 'quantity', 'number', 'required', 1, NULL, NULL),
    ('sale_detail', 4, 'unit_price', 'number', 'required', 0, NULL, NULL),
    ('supplier', 1, 'supplier_id', 'number', 'key', NULL, NULL, NULL),
    ('supplier', 2, 'supplier_name', 'text', 'required', NULL, NULL, NULL),
    ('supplier', 3, 'phone_number', 'text', 'optional', NULL, NULL, NULL),
    ('product_supplier', 1, 'supplier_id', 'number', 'key', NULL, NULL, 'supplier'),
    ('product_supplier', 2, 'barcode_number', 'text', 'key', NULL, NULL, 'product'),
    ('product_supplier', 3, 'supply_price', 'number', 'required', 0, NULL, NULL),
    ('purchase_order', 1, 'order_id', 'number', 'key', NULL, NULL, NULL),
    ('purchase_order', 2, 'store_id', 'number', 'required', NULL, NULL, 'store'),
    ('purchase_order', 3, 'supplier_id', 'number', 'required', NULL, NULL, 'supplier'),
    ('purchase_order', 4, 'order_date', 'time', 'required', NULL, '2025-07-01 00:00:00', NULL),
    ('purchase_order_detail', 1, 'order_id', 'number', 'key', NULL, NULL, 'purchase_order'),
    ('purchase_order_detail', 2, 'barcode_number', 'text', 'key', NULL, NULL, 'product'),
    ('purchase_order_detail', 3, 'order_quantity', 'number', 'required', 1, NULL, NULL),
    ('supply_record', 1, 'receipt_id', 'number', 'key', NULL, NULL, NULL),
    ('supply_record', 2, 'order_id', 'number', 'required', NULL, NULL, 'purchase_order'),
    ('supply_record', 3, 'supplier_id', 'number', 'required', NULL, NULL, 'supplier'),
    ('supply_record', 4, 'supplied_at', 'time', 'required', NULL, NULL, NULL),
    ('supply_record_detail', 1, 'receipt_id', 'number', 'key', NULL, NULL, 'supply_record'),
    ('supply_record_detail', 2, 'barcode_number', 'text', 'key', NULL, NULL, 'product'),
    ('supply_record_detail', 3, 'supplied_quantity', 'number', 'required', 1, NULL, NULL)
),
given AS (
    SELECT row_id, model.*, json_type(document, '/' || column_name) AS json_kind,
           json_extract_string(document, '/' || column_name) AS written
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS document FROM import_row)
    JOIN model ON table_name = target_table
    WHERE json_type(document) = 'OBJECT'
),
cells AS (
    SELECT * EXCLUDE (written), json_kind IS NULL AND fallback IS NOT NULL AS defaulted,
           CASE WHEN json_kind IS NULL THEN fallback ELSE written END AS cell
    FROM given
    QUALIFY bool_and(
        CASE WHEN written IS NULL THEN true
             WHEN kind = 'number' THEN json_kind LIKE '%BIGINT' AND TRY_CAST(written AS BIGINT) IS NOT NULL
             WHEN kind = 'time' THEN
                 strftime(try_strptime(written, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') IS NOT DISTINCT FROM written
             ELSE true END
    ) OVER (PARTITION BY row_id)
)
