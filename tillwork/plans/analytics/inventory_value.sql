SELECT store_id, state, city, sum(stock_quantity * selling_price)::BIGINT AS inventory_value
FROM store_inventory JOIN store USING (store_id)
GROUP BY ALL
ORDER BY inventory_value DESC, store_id
