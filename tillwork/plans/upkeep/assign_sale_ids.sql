WITH
${raw_cells},
imported AS (
    SELECT row_id, table_name, (max(cell) FILTER (column_name = 'sale_id'))::BIGINT AS old_sale_id,
           max(cell) FILTER (column_name = 'sale_date') AS sale_date
    FROM cells
    GROUP BY row_id, table_name
    HAVING old_sale_id IS NOT NULL
),
headers AS (
    SELECT old_sale_id, row_id AS header_row_id,
           (SELECT coalesce(max(sale_id), 0) FROM sale) + row_number() OVER (ORDER BY sale_date NULLS LAST, old_sale_id)
               AS new_sale_id
    FROM (FROM imported WHERE table_name = 'sale' QUALIFY row_id = min(row_id) OVER (PARTITION BY old_sale_id))
)
SELECT row_id, table_name, old_sale_id, new_sale_id
FROM imported JOIN headers USING (old_sale_id)
WHERE table_name = 'sale_detail' OR row_id = header_row_id
