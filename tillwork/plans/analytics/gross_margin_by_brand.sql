WITH
${unfolded_lists}
SELECT *, revenue - uncosted_revenue - total_cost AS margin,
       margin / nullif(revenue - uncosted_revenue, 0) AS margin_rate
FROM (
    SELECT brand_id, brand_name, date_trunc('month', sale_date)::DATE AS sale_month,
           sum(quantity)::BIGINT AS total_quantity, sum(quantity * unit_price)::BIGINT AS revenue,
           sum(if(cost IS NULL, quantity * unit_price, 0))::BIGINT AS uncosted_revenue,
           coalesce(sum(quantity * cost), 0)::BIGINT AS total_cost
    FROM sale_detail
    JOIN sale USING (sale_id)
    JOIN product USING (barcode_number)
    LEFT JOIN (SELECT barcode_number, min(supply_price) AS cost FROM offers GROUP BY ALL) USING (barcode_number)
    GROUP BY ALL
)
