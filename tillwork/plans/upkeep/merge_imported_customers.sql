WITH
${raw_cells},
imported AS (
    SELECT row_id, table_name, max(cell) FILTER (column_name = 'customer_id') AS imported_id,
           max(cell) FILTER (column_name = 'phone_number') AS phone_number,
           max(cell) FILTER (column_name = 'member_name') AS imported_name,
           (max(cell) FILTER (column_name = 'point'))::BIGINT AS imported_point
    FROM cells
    WHERE table_name IN ('customer', 'member')
    GROUP BY row_id, table_name
    HAVING count(cell) = count(*) AND coalesce(imported_point, 0) >= 0
),
kept AS (FROM imported QUALIFY row_id = min(row_id) OVER (PARTITION BY table_name, imported_id)),
incoming AS (
    SELECT customers.row_id, customers.phone_number, members.imported_name, members.imported_point
    FROM (
        FROM kept WHERE table_name = 'customer' QUALIFY row_id = min(row_id) OVER (PARTITION BY phone_number)
    ) customers
    LEFT JOIN (FROM kept WHERE table_name = 'member') members USING (imported_id)
)
SELECT coalesce(customer_id, (SELECT coalesce(max(customer_id), 0) FROM customer_account)
                             + row_number() OVER (PARTITION BY customer_id ORDER BY row_id)) AS customer_id,
       phone_number,
       CASE WHEN row_id IS NULL THEN 'existing' WHEN account.is_member IS NULL THEN 'imported' ELSE 'both' END
           AS origin,
       account.is_member IS TRUE OR imported_point IS NOT NULL AS is_member,
       if(account.is_member, member_name, imported_name) AS member_name,
       if(account.is_member, coalesce(point, 0) + coalesce(imported_point, 0), imported_point) AS point
FROM customer_account account FULL JOIN incoming USING (phone_number)
