-- End-of-day stock quantity and value per item and warehouse.
WITH d AS (
    SELECT item_id, location_id, CAST(created_date AS DATE) AS day, SUM(qty) AS day_qty, SUM(amount) AS day_amount
    FROM item_movement GROUP BY ALL
)
SELECT item_id, location_id, day, CAST(day_qty AS DECIMAL(38,4)) AS day_qty,
       CAST(SUM(day_qty) OVER w AS DECIMAL(38,4)) AS qty_on_hand,
       CAST(SUM(day_amount) OVER w AS DECIMAL(38,4)) AS value_on_hand
FROM d WINDOW w AS (PARTITION BY item_id, location_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
