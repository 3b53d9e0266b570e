WITH
${unfolded_lists}
SELECT barcode_number, supplier_id, supplier_name, supply_price,
       count(*) OVER (PARTITION BY barcode_number) AS offer_count
FROM offers
QUALIFY row_number() OVER (PARTITION BY barcode_number ORDER BY supply_price, supplier_id) = 1
