WITH
${raw_cells}
SELECT row_id, table_name, column_name, TRY_CAST(cell AS BIGINT) AS bad_value FROM cells WHERE bad_value < minimum
