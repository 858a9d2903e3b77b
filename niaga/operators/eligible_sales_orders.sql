-- Orders entering the sales report for 2025-01-01 .. 2025-12-31 00:00 UTC, warehouses 1-3.
WITH cs AS (
    SELECT source, channel_status, MIN(status) AS status, MIN(internal_status) AS internal_status
    FROM channel_status GROUP BY source, channel_status
)
SELECT h.salesorder_id, h.salesorder_no, h.source, h.transaction_date, h.location_id,
       cs.status AS marketplace_status, cs.internal_status
FROM salesorder_header h
LEFT JOIN cs ON cs.source = h.source AND cs.channel_status = h.channel_status
WHERE h.transaction_date BETWEEN TIMESTAMPTZ '2025-01-01 00:00:00+00' AND TIMESTAMPTZ '2025-12-31 00:00:00+00'
  AND h.location_id IN (1, 2, 3)
  AND h.is_paid IS TRUE
  AND h.is_canceled IS NOT TRUE
  AND (cs.internal_status IS NULL OR cs.internal_status <> 'CANCELED')
  AND (h.source IS DISTINCT FROM 64 OR h.transaction_date >= TIMESTAMPTZ '2025-10-02 00:00:00+00')
