-- Cancellation rate per channel and month from the flag, the channel mapping and the log.
WITH cs AS (SELECT source, channel_status, MIN(internal_status) AS internal_status FROM channel_status GROUP BY ALL),
logged AS (SELECT DISTINCT salesorder_id FROM salesorder_status WHERE action_id = '50'),
o AS (
    SELECT CAST(date_trunc('month', h.transaction_date) AS DATE) AS month, h.source,
           CASE WHEN h.is_canceled IS TRUE OR cs.internal_status = 'CANCELED' OR l.salesorder_id IS NOT NULL THEN 1 ELSE 0 END AS c
    FROM salesorder_header h
    LEFT JOIN cs ON cs.source = h.source AND cs.channel_status = h.channel_status
    LEFT JOIN logged l ON l.salesorder_id = h.salesorder_id
)
SELECT month, source, COUNT(*) AS orders, SUM(c) AS cancelled, SUM(c) / COUNT(*) AS rate FROM o GROUP BY ALL
