SELECT order_id, store_id, city, purchase_order.supplier_id, supplier_name, order_date,
       if(receipt_id IS NULL, 'Pending', 'Supplied') AS supply_status
FROM purchase_order
JOIN store USING (store_id)
JOIN supplier_catalog USING (supplier_id)
LEFT JOIN supply_record USING (order_id)
ORDER BY order_id
