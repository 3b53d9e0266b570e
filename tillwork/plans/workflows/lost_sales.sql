WITH RECURSIVE
${allocated_entries}
SELECT store_id, barcode_number, count(*) AS refused_entries, min(request_id) AS first_request_id,
       sum(quantity::DOUBLE) AS lost_units, sum(quantity::DOUBLE * unit_price) AS lost_revenue
FROM allocated
WHERE outcome = 'insufficient_stock'
GROUP BY ALL
