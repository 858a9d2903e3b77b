-- Distinct status events that arrived more than a day after they happened.
SELECT DISTINCT salesorder_id, action_id, created_date, received_at,
       (epoch_us(received_at) - epoch_us(created_date)) / 3600000000.0 AS delay_hours
FROM salesorder_status
WHERE created_date IS NOT NULL AND (epoch_us(received_at) - epoch_us(created_date)) / 3600000000.0 > 24
