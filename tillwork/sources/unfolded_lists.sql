-- The lists of the record tables, as one row per element.
offers AS (SELECT supplier_id, supplier_name, unnest(offers, recursive := true) FROM supplier_catalog),
assignments AS (SELECT type_id, unnest(barcodes) AS barcode_number FROM product_type),
order_lines AS (SELECT order_id, store_id, supplier_id, unnest(details, recursive := true) FROM purchase_order),
receipt_lines AS (SELECT receipt_id, order_id, supplied_at, unnest(details, recursive := true) FROM supply_record),
pending_lines AS (SELECT * FROM order_lines ANTI JOIN supply_record USING (order_id))
