SELECT customer_id, coalesce(point, 0) AS point_before, count(sale_id) AS sale_count,
       coalesce(sum(total_amount // 100), 0)::BIGINT AS points_earned, point_before + points_earned AS point_after
FROM customer_account LEFT JOIN sale USING (customer_id)
WHERE is_member
GROUP BY customer_id, point
