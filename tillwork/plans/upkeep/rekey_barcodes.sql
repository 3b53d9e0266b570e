WITH
${unfolded_lists},
decided AS (
    SELECT barcode_number AS old_barcode, repeat('0', 13 - length(barcode_number)) || barcode_number AS padded,
           CASE WHEN length(barcode_number) >= 13 THEN 'unchanged'
                WHEN count(*) OVER (PARTITION BY padded) > 1 THEN 'conflict' ELSE 'changed' END AS outcome
    FROM product
)
SELECT old_barcode, if(outcome = 'changed', padded, old_barcode) AS new_barcode, outcome,
       (SELECT count(*) FROM assignments WHERE barcode_number = old_barcode) AS category_refs,
       (SELECT count(*) FROM offers WHERE barcode_number = old_barcode) AS offer_refs,
       (SELECT count(*) FROM store_inventory WHERE barcode_number = old_barcode) AS inventory_refs,
       (SELECT count(*) FROM sale_detail WHERE barcode_number = old_barcode) AS sale_refs,
       (SELECT count(*) FROM order_lines WHERE barcode_number = old_barcode) AS order_refs,
       (SELECT count(*) FROM receipt_lines WHERE barcode_number = old_barcode) AS receipt_refs
FROM decided
