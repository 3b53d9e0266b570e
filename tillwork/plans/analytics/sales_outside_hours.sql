SELECT sale_id, store_id, sale_date, total_amount, (rung - closes + 86400) % 86400 AS seconds_after_close
FROM (SELECT *, epoch(sale_date::TIME)::BIGINT AS rung FROM sale)
JOIN (
    SELECT store_id, epoch(TRY_CAST(open_time AS TIME))::BIGINT AS opens,
           epoch(TRY_CAST(close_time AS TIME))::BIGINT AS closes
    FROM store
    WHERE open_time SIMILAR TO '\d\d:\d\d' AND close_time SIMILAR TO '\d\d:\d\d'
) USING (store_id)
WHERE CASE WHEN opens < closes THEN rung < opens OR rung >= closes ELSE rung >= closes AND rung < opens END
