SELECT search_text, customer_id, phone_number,
       CASE WHEN is_member THEN 'Member' WHEN is_non_member THEN 'NonMember' ELSE 'Unknown' END AS customer_type
FROM (SELECT unnest(['77', '1_-2', '12%34', '']) AS search_text)
JOIN customer_account ON phone_number LIKE '%' || search_text || '%'
ORDER BY search_text, customer_id
