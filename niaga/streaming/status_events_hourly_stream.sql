-- Distinct status events arriving within a day, counted per UTC hour and code.
WITH e AS (
    SELECT DISTINCT salesorder_id, action_id, created_date, received_at FROM salesorder_status
    WHERE created_date IS NOT NULL AND epoch_us(received_at) - epoch_us(created_date) <= 24 * 3600000000
)
SELECT date_trunc('hour', created_date) AS hour, action_id, COUNT(*) AS events FROM e GROUP BY ALL
