${allocated_entries},
-- buyers: the account of every phone on a sold cart.
buyers AS (
    SELECT phone, if(customer_id IS NULL, request_id, NULL) AS created_by,
           coalesce(is_member, enroll IN ('y', 'Y')) AS is_member,
           coalesce(customer_id, (SELECT coalesce(max(customer_id), 0) FROM customer_account)
                                 + row_number() OVER (PARTITION BY customer_id ORDER BY request_id)) AS customer_id
    FROM (
        SELECT * FROM requests SEMI JOIN admitted USING (request_id)
        WHERE phone <> ''
        QUALIFY request_id = min(request_id) OVER (PARTITION BY phone)
    )
    LEFT JOIN customer_account ON phone_number = phone
)
