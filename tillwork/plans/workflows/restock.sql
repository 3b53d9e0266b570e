WITH
${typed_requests},
${accepted_receipts}
SELECT store_id, barcode_number, store_inventory.stock_quantity AS stock_before,
       (store_inventory.stock_quantity + coalesce(sum(supplied_quantity), 0))::BIGINT AS stock_after
FROM store_inventory LEFT JOIN delivered USING (store_id, barcode_number)
GROUP BY store_id, barcode_number, store_inventory.stock_quantity
