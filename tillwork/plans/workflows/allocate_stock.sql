WITH RECURSIVE
${allocated_entries}
SELECT request_id, line_no, outcome, unit_price, stock_after FROM allocated
