WITH
${typed_requests},
signups AS (
    SELECT request_id, phone AS phone_number, min(request_id) OVER same_phone AS first_id,
           first_value(member_name) OVER same_phone AS first_name
    FROM requests
    WHERE kind = 'member'
    WINDOW same_phone AS (PARTITION BY phone ORDER BY request_id)
)
SELECT request_id,
       CASE WHEN is_member OR request_id > first_id THEN 'already_member'
            WHEN is_member IS NULL THEN 'created' ELSE 'converted' END AS outcome,
       coalesce(customer_id, (SELECT coalesce(max(customer_id), 0) FROM customer_account)
                             + dense_rank() OVER (PARTITION BY customer_id ORDER BY first_id)) AS customer_id,
       if(is_member, member_name, first_name) AS member_name, if(is_member, point, 0) AS point
FROM signups LEFT JOIN customer_account USING (phone_number)
