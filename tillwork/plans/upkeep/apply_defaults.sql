WITH
${raw_cells}
SELECT row_id, table_name,
       (max(cell) FILTER (column_name = 'point'))::BIGINT AS point,
       (max(cell) FILTER (column_name = 'total_amount'))::BIGINT AS total_amount,
       (max(cell) FILTER (column_name = 'sale_date'))::TIMESTAMP AS sale_date,
       (max(cell) FILTER (column_name = 'order_date'))::TIMESTAMP AS order_date,
       count(*) FILTER (defaulted) AS defaulted_count
FROM cells
WHERE fallback IS NOT NULL
GROUP BY row_id, table_name
