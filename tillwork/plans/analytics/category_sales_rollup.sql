WITH RECURSIVE
${category_ancestors},
${unfolded_lists},
covered AS (SELECT DISTINCT ancestor_id AS type_id, barcode_number FROM closure JOIN assignments USING (type_id))
SELECT type_id, type_name, count(DISTINCT barcode_number) AS product_count, count(DISTINCT sale_id) AS sale_count,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       coalesce(sum(quantity * unit_price), 0)::BIGINT AS total_sales
FROM product_type LEFT JOIN covered USING (type_id) LEFT JOIN sale_detail USING (barcode_number)
GROUP BY ALL
