SELECT * FROM sale
ORDER BY sale_id
