WITH RECURSIVE
${typed_requests},
${accepted_receipts},
queue AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY store_id, barcode_number ORDER BY request_id, line_no) AS turn
    FROM (
        SELECT store_id, barcode_number, request_id, line_no, -quantity AS units
        FROM entries
        WHERE kind = 'sale' AND quantity IS NOT NULL
        UNION ALL
        SELECT store_id, barcode_number, request_id, 0, supplied_quantity FROM delivered
    )
),
remaining AS (
    SELECT store_id, barcode_number, 1::BIGINT AS turn, stock_quantity AS stock FROM store_inventory
    UNION ALL
    SELECT store_id, barcode_number, turn + 1, if(stock + units >= 0, stock + units, stock)
    FROM remaining JOIN queue USING (store_id, barcode_number, turn)
)
SELECT store_id, barcode_number,
       coalesce(sum(-units) FILTER (units < 0 AND stock + units >= 0), 0)::BIGINT AS sold_units,
       coalesce(sum(units) FILTER (units > 0), 0)::BIGINT AS received_units,
       count(*) FILTER (stock + units < 0) AS refused_entries, arg_max(stock, turn) AS stock_quantity
FROM remaining LEFT JOIN queue USING (store_id, barcode_number, turn)
GROUP BY store_id, barcode_number
