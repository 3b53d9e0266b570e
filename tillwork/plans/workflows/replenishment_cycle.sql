WITH
${unfolded_lists},
pending AS (SELECT store_id, barcode_number, sum(order_quantity)::BIGINT AS ordered FROM pending_lines GROUP BY ALL)
SELECT *, stock_before + pending_units + reordered_units AS stock_after
FROM (
    SELECT store_id, barcode_number, stock_quantity AS stock_before, coalesce(ordered, 0) AS pending_units,
           if(stock_quantity <= 10 AND ordered IS NULL AND barcode_number IN (SELECT barcode_number FROM offers),
              40 - stock_quantity, 0) AS reordered_units
    FROM store_inventory LEFT JOIN pending USING (store_id, barcode_number)
)
