WITH
${typed_requests},
${unfolded_lists},
checked AS (
    SELECT request_id,
           CASE WHEN city IS NULL THEN 'unknown_store' WHEN supplier_name IS NULL THEN 'unknown_supplier' END AS refusal
    FROM requests LEFT JOIN store USING (store_id) LEFT JOIN supplier_catalog USING (supplier_id)
    WHERE kind = 'order'
),
tallies AS (
    SELECT request_id, count(DISTINCT barcode_number) FILTER (offered AND quantity IS NOT NULL) AS line_count,
           TRY_CAST(coalesce(sum(quantity) FILTER (offered), 0) AS BIGINT) AS total_quantity,
           count(*) FILTER (NOT offered) AS not_supplied_count,
           count(*) FILTER (offered AND quantity IS NULL) AS bad_quantity_count
    FROM checked LEFT JOIN (
        SELECT *, supplier_name IS NOT NULL AS offered FROM entries LEFT JOIN offers USING (supplier_id, barcode_number)
    ) USING (request_id)
    WHERE refusal IS NULL
    GROUP BY request_id
)
SELECT request_id,
       CASE WHEN refusal IS NOT NULL THEN refusal WHEN total_quantity IS NULL THEN 'too_large'
            WHEN line_count > 0 THEN 'created' ELSE 'empty_order' END AS outcome,
       if(total_quantity > 0, (SELECT coalesce(max(order_id), 0) FROM purchase_order)
                              + count(*) FILTER (total_quantity > 0) OVER (ORDER BY request_id), NULL) AS order_id,
       line_count, total_quantity, not_supplied_count, bad_quantity_count
FROM checked LEFT JOIN tallies USING (request_id)
