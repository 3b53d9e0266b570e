SELECT *, old_total <> total_amount AS changed
FROM (
    SELECT sale_id, sale.total_amount AS old_total, coalesce(sum(quantity * unit_price), 0)::BIGINT AS total_amount
    FROM sale LEFT JOIN sale_detail USING (sale_id)
    GROUP BY ALL
)
