-- Each order's channel status text mapped by exact (source, text) match.
WITH cs AS (
    SELECT source, channel_status, MIN(status) AS status, MIN(internal_status) AS internal_status
    FROM channel_status GROUP BY source, channel_status
), names AS (
    SELECT source, MIN(channel_name) AS channel_name FROM channel_status GROUP BY source
)
SELECT h.salesorder_id, h.source, h.channel_status, n.channel_name, cs.status, cs.internal_status
FROM salesorder_header h
LEFT JOIN cs ON cs.source = h.source AND cs.channel_status = h.channel_status
LEFT JOIN names n ON n.source = h.source
