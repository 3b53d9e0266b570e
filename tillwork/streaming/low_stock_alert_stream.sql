WITH RECURSIVE
${allocated_entries}
SELECT store_id, barcode_number, 'low' AS alert, request_id, requested_at, stock_after
FROM admitted
WHERE stock > 10 AND stock_after <= 10
UNION ALL
SELECT store_id, barcode_number, 'sold_out', request_id, requested_at, stock_after FROM admitted WHERE stock_after = 0
