-- Paid, active orders with a due date that were ready to ship late or never.
WITH r AS (SELECT salesorder_id, MAX(created_date) AS rts_at FROM salesorder_status WHERE action_id = '900' GROUP BY ALL)
SELECT h.salesorder_id, h.store_id, h.location_id, h.due_date, r.rts_at,
       (epoch_us(r.rts_at) - epoch_us(h.due_date)) / 3600000000.0 AS hours_late,
       r.rts_at IS NULL AS never_ready
FROM salesorder_header h LEFT JOIN r ON r.salesorder_id = h.salesorder_id
WHERE h.is_paid IS TRUE AND h.is_canceled IS NOT TRUE AND h.due_date IS NOT NULL
  AND (r.rts_at IS NULL OR r.rts_at > h.due_date)
