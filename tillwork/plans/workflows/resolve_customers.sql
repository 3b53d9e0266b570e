WITH RECURSIVE
${cart_buyers}
SELECT phone AS phone_number, customer_id,
       CASE WHEN created_by IS NULL THEN 'known' WHEN is_member THEN 'new_member' ELSE 'new_non_member' END AS outcome,
       created_by
FROM buyers
