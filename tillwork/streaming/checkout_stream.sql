WITH RECURSIVE
${allocated_entries}
SELECT store_id, barcode_number, count(DISTINCT request_id) AS sale_count,
       coalesce(sum(quantity), 0)::BIGINT AS sold_units, sold_units * selling_price AS revenue,
       store_inventory.stock_quantity - sold_units AS stock_quantity
FROM store_inventory LEFT JOIN admitted USING (store_id, barcode_number)
GROUP BY store_id, barcode_number, selling_price, store_inventory.stock_quantity
