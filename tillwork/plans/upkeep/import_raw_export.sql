WITH RECURSIVE
${raw_cells},
checked AS (
    SELECT row_id, table_name, list(cell ORDER BY place) FILTER (role = 'key') AS row_key,
           max(cell) FILTER (role = 'unique') AS unique_value,
           CASE WHEN bool_or(cell IS NULL AND role <> 'optional') THEN 'null_value'
                WHEN bool_or(TRY_CAST(cell AS BIGINT) < minimum) THEN 'out_of_range' END AS fault
    FROM cells
    GROUP BY row_id, table_name
),
first_keys AS (
    FROM checked WHERE fault IS NULL QUALIFY row_id = min(row_id) OVER (PARTITION BY table_name, row_key)
),
first_values AS (
    FROM first_keys QUALIFY unique_value IS NULL OR row_id = min(row_id) OVER (PARTITION BY table_name, unique_value)
),
links AS MATERIALIZED (
    SELECT child.row_id, parent.row_id AS parent_row_id
    FROM (FROM cells SEMI JOIN first_values USING (row_id)) child
    LEFT JOIN first_values parent ON parent.table_name = parent_table AND parent.row_key = [cell]
    WHERE parent_table IS NOT NULL AND cell IS NOT NULL
),
orphans AS (
    SELECT row_id FROM links WHERE parent_row_id IS NULL
    UNION
    SELECT links.row_id FROM links JOIN orphans ON orphans.row_id = parent_row_id
)
SELECT row_id, target_table,
       CASE WHEN table_name IS NULL THEN 'unreadable'
            WHEN fault IS NOT NULL THEN fault
            WHEN row_id NOT IN (SELECT row_id FROM first_keys) THEN 'duplicate_key'
            WHEN row_id NOT IN (SELECT row_id FROM first_values) THEN 'duplicate_value'
            WHEN row_id IN (SELECT row_id FROM orphans) THEN 'orphan'
            ELSE 'loaded' END AS outcome
FROM import_row LEFT JOIN checked USING (row_id)
