WITH
${raw_cells}
SELECT table_name, rule, row_key, count(*) AS row_count, min(row_id) AS first_row_id
FROM (
    SELECT row_id, table_name, if(role = 'key', 'primary_key', column_name) AS rule,
           string_agg(cell, '|' ORDER BY place) AS row_key
    FROM cells
    WHERE role IN ('key', 'unique')
    GROUP BY ALL
    HAVING count(cell) = count(*)
)
GROUP BY ALL
HAVING count(*) > 1
