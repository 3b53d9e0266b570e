SELECT supplier_id, row_number() OVER (PARTITION BY supplier_id ORDER BY order_date, order_id) AS queue_no,
       order_id, store_id, city, order_date, len(details) AS item_count
FROM purchase_order JOIN store USING (store_id) ANTI JOIN supply_record USING (order_id)
WHERE len(details) > 0
