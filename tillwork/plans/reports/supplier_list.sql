SELECT * EXCLUDE (offers) FROM supplier_catalog
ORDER BY supplier_id
