WITH
${typed_requests},
phones AS (
    SELECT phone AS phone_number, min(request_id) AS first_id,
           arg_min(member_name, request_id) FILTER (kind = 'member') AS signup_name
    FROM requests
    WHERE kind IN ('member', 'non_member')
    GROUP BY phone
),
accounts AS (
    SELECT *, signup_name IS NOT NULL AND is_member IS NOT TRUE AS joins
    FROM customer_account FULL JOIN phones USING (phone_number)
)
SELECT coalesce(customer_id, (SELECT coalesce(max(customer_id), 0) FROM customer_account)
                             + row_number() OVER (PARTITION BY customer_id ORDER BY first_id)) AS customer_id,
       phone_number, joins OR is_member IS TRUE AS is_member, if(joins, signup_name, member_name) AS member_name,
       if(joins, 0, point) AS point,
       if(first_id IS NULL OR accounts.is_member, is_non_member, NOT joins) AS is_non_member
FROM accounts
