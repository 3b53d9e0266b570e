SELECT min(customer_id) AS customer_id, arg_min(phone_number, customer_id) AS phone_number, count(*) AS account_count,
       CASE WHEN bool_or(is_member) THEN 'Member' WHEN bool_or(is_non_member) THEN 'NonMember' ELSE 'Unknown' END
           AS customer_type,
       first(member_name ORDER BY customer_id) FILTER (is_member) AS member_name,
       (sum(coalesce(point, 0)) FILTER (is_member))::BIGINT AS point, coalesce(sum(sales), 0)::BIGINT AS sale_count
FROM customer_account LEFT JOIN (SELECT customer_id, count(*) AS sales FROM sale GROUP BY ALL) USING (customer_id)
GROUP BY coalesce(nullif(regexp_replace(phone_number, '[^0-9]', '', 'g'), ''), '#' || customer_id)
