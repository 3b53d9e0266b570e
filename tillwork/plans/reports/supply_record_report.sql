SELECT receipt_id, order_id, supplier_id, supplier_name, supplied_at
FROM supply_record JOIN supplier_catalog USING (supplier_id)
ORDER BY receipt_id
