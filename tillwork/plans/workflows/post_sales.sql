WITH RECURSIVE
${allocated_entries}
SELECT (SELECT coalesce(max(sale_id), 0) FROM sale) + dense_rank() OVER (ORDER BY request_id) AS sale_id,
       barcode_number, sum(quantity)::BIGINT AS quantity, unit_price
FROM admitted
GROUP BY request_id, barcode_number, unit_price
