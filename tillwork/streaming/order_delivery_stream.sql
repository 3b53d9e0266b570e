SELECT orders.order_id, store_id, orders.supplier_id, if(receipt_id IS NULL, 'missed', 'delivered') AS status,
       receipt_id, supplied_at
FROM purchase_order orders
LEFT JOIN supply_record receipts
    ON receipts.order_id = orders.order_id AND supplied_at BETWEEN order_date AND order_date + INTERVAL 168 HOURS
QUALIFY row_number() OVER (PARTITION BY orders.order_id ORDER BY supplied_at, receipt_id) = 1
