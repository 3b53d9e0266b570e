WITH RECURSIVE
${allocated_entries}
SELECT request_id, line_no, store_id, barcode_number, quantity, unit_price, outcome FROM priced
