-- Receipts with stock left after all issues used them up from the oldest on.
WITH runs AS (
    SELECT *, SUM(CASE WHEN qty > 0 THEN qty ELSE 0 END) OVER (
                  PARTITION BY item_id, location_id ORDER BY created_date, item_movement_id ROWS UNBOUNDED PRECEDING) AS upto,
           SUM(CASE WHEN qty < 0 THEN -qty ELSE 0 END) OVER (PARTITION BY item_id, location_id) AS used
    FROM item_movement
), layers AS (
    SELECT *, LEAST(qty, upto - used) AS remaining FROM runs WHERE qty > 0 AND upto > used
), units AS (
    SELECT *, CAST(amount * 10000 AS HUGEINT) * CAST(remaining * 10000 AS HUGEINT) AS n, CAST(qty * 10000 AS HUGEINT) AS q
    FROM layers
)
SELECT item_movement_id, item_id, location_id, created_date AS received_at,
       CAST((SELECT epoch_us(MAX(created_date)) FROM item_movement) - epoch_us(created_date) AS BIGINT) // 86400000000 AS age_days,
       CAST(remaining AS DECIMAL(18,4)) AS remaining_qty,
       CAST(CAST(SIGN(n) * ((2 * ABS(n) + q) // (2 * q)) AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(38,4)) AS remaining_value
FROM units
