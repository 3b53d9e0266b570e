WITH
${raw_cells}
SELECT row_id, table_name, column_name FROM cells WHERE cell IS NULL AND role <> 'optional'
