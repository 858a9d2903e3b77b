-- Channel status texts on orders with no mapping row, with a trimmed, lower-cased near match.
WITH seen AS (
    SELECT source, channel_status, COUNT(*) AS orders FROM salesorder_header
    WHERE channel_status IS NOT NULL GROUP BY ALL
), missing AS (
    SELECT s.* FROM seen s
    WHERE NOT EXISTS (SELECT 1 FROM channel_status c WHERE c.source = s.source AND c.channel_status = s.channel_status)
)
SELECT m.source, m.channel_status, m.orders, MIN(c.channel_status) AS near_match
FROM missing m LEFT JOIN channel_status c
  ON c.source = m.source AND lower(trim(c.channel_status)) = lower(trim(m.channel_status))
GROUP BY m.source, m.channel_status, m.orders
