-- requests: each request once, with its typed text stripped. entries: their entries, in list order.
requests AS (
    SELECT request_id, kind, requested_at, store_id, supplier_id, order_id, entries,
           regexp_replace(coalesce(phone, ''), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+\z', '', 'g') AS phone,
           regexp_replace(coalesce(enroll, ''), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+\z', '', 'g') AS enroll,
           regexp_replace(coalesce(member_name, ''), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+\z', '', 'g') AS member_name
    FROM (SELECT DISTINCT * FROM request_log)
),
entries AS (
    SELECT request_id, kind, requested_at, store_id, supplier_id, line_no,
           regexp_replace(coalesce(entry.barcode_number, ''), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+\z', '', 'g')
               AS barcode_number,
           nullif(TRY_CAST(regexp_extract(entry.quantity, '^[\t-\r\x{85}\pZ]*\+?([0-9]+)[\t-\r\x{85}\pZ]*\z', 1)
                           AS BIGINT), 0) AS quantity
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS line_no FROM requests)
)
