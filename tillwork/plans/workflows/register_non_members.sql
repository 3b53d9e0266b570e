WITH
${typed_requests},
listings AS (
    SELECT request_id, phone AS phone_number, min(request_id) OVER (PARTITION BY phone) AS first_id
    FROM requests
    WHERE kind = 'non_member'
)
SELECT request_id,
       CASE WHEN is_member IS NULL AND request_id = first_id THEN 'created'
            WHEN is_non_member THEN 'already_non_member'
            WHEN is_member THEN 'already_member'
            WHEN request_id = first_id THEN 'classified'
            ELSE 'already_non_member' END AS outcome,
       coalesce(customer_id, (SELECT coalesce(max(customer_id), 0) FROM customer_account)
                             + dense_rank() OVER (PARTITION BY customer_id ORDER BY first_id)) AS customer_id
FROM listings LEFT JOIN customer_account USING (phone_number)
