WITH
${unfolded_lists}
SELECT if(is_member, 'both_subtypes', 'no_subtype') AS rule, customer_id AS record_id
FROM customer_account
WHERE is_member = is_non_member
UNION ALL
SELECT 'sale_without_lines', sale_id FROM sale ANTI JOIN sale_detail USING (sale_id)
UNION ALL
SELECT 'total_mismatch', sale_id
FROM sale LEFT JOIN sale_detail USING (sale_id)
GROUP BY sale_id, total_amount
HAVING total_amount <> coalesce(sum(quantity * unit_price), 0)
UNION ALL
SELECT 'order_without_lines', order_id FROM purchase_order WHERE len(details) = 0
UNION ALL
SELECT DISTINCT 'line_not_offered', order_id FROM order_lines ANTI JOIN offers USING (supplier_id, barcode_number)
UNION ALL
SELECT 'received_twice', order_id FROM supply_record GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'other_supplier', receipt_id
FROM supply_record JOIN purchase_order USING (order_id)
WHERE supply_record.supplier_id <> purchase_order.supplier_id
UNION ALL
SELECT 'received_before_ordered', receipt_id
FROM supply_record JOIN purchase_order USING (order_id)
WHERE supplied_at < order_date
