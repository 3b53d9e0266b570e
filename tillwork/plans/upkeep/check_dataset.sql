-- The database behind the record tables enforces the model. Only their members' columns may be null.
WITH
${raw_cells},
keyed AS (
    SELECT table_name, if(role = 'key', 'primary_key', 'unique') AS rule,
           string_agg(column_name, '|' ORDER BY place) AS key_name, list(cell ORDER BY place) AS row_key
    FROM cells
    WHERE role IN ('key', 'unique')
    GROUP BY row_id, table_name, role
    HAVING count(cell) = count(*)
),
broken (dataset, table_name, rule, column_name) AS (
    SELECT 'import', table_name, 'not_null', column_name FROM cells WHERE cell IS NULL AND role <> 'optional'
    UNION ALL
    SELECT 'import', table_name, 'range', column_name FROM cells WHERE TRY_CAST(cell AS BIGINT) < minimum
    UNION ALL
    SELECT 'import', table_name, rule, key_name FROM keyed
    QUALIFY count(*) OVER (PARTITION BY table_name, rule, row_key) > 1
    UNION ALL
    SELECT 'import', table_name, 'foreign_key', column_name
    FROM cells child
    ANTI JOIN cells parent
        ON parent.role = 'key' AND parent.table_name = child.parent_table AND parent.cell = child.cell
    WHERE parent_table IS NOT NULL AND cell IS NOT NULL
    UNION ALL
    SELECT 'records', 'member', 'not_null', 'member_name' FROM customer_account WHERE is_member AND member_name IS NULL
    UNION ALL
    SELECT 'records', 'member', 'not_null', 'point' FROM customer_account WHERE is_member AND point IS NULL
)
SELECT *, count(*) AS row_count FROM broken GROUP BY ALL
