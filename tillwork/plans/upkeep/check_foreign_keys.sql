WITH
${raw_cells}
SELECT row_id, table_name, column_name, parent_table, cell AS missing_key
FROM cells child
ANTI JOIN cells parent ON parent.role = 'key' AND parent.table_name = child.parent_table AND parent.cell = child.cell
WHERE parent_table IS NOT NULL AND cell IS NOT NULL
