-- Weekly units per item and warehouse, forecast four weeks past the last full week: exponential
-- smoothing over all weeks (those without sales are 0), and half the trend that a second
-- smoothing lags behind by; never below 0.
WITH weekly AS (
    SELECT d.item_id, h.location_id, CAST(date_trunc('week', h.transaction_date) AS DATE) AS week,
           CAST(SUM(d.qty_in_base) AS DOUBLE) AS units
    FROM salesorder_detail d JOIN salesorder_header h ON h.salesorder_id = d.salesorder_id
    WHERE h.is_paid IS TRUE AND h.is_canceled IS NOT TRUE AND d.qty_in_base IS NOT NULL
    GROUP BY ALL
), origin AS (
    SELECT CAST(date_trunc('week', CAST(MAX(transaction_date) AS DATE) + INTERVAL 1 DAY) - INTERVAL 7 DAY AS DATE) AS origin
    FROM salesorder_header WHERE is_paid IS TRUE AND is_canceled IS NOT TRUE
), aged AS (
    SELECT w.*, o.origin, date_diff('day', w.week, o.origin) // 7 AS back FROM weekly w, origin o
), stats AS (
    SELECT item_id, location_id, origin,
           SUM(CASE WHEN back >= 0 THEN units * 0.2 * pow(0.8, back) ELSE 0 END) AS level,
           SUM(CASE WHEN back >= 0 THEN units * 0.04 * (back + 1) * pow(0.8, back) ELSE 0 END) AS twice
    FROM aged GROUP BY ALL
)
SELECT item_id, location_id, CAST(origin + INTERVAL (7 * h) DAY AS DATE) AS week, CAST(h AS INTEGER) AS horizon,
       ROUND(GREATEST(0.0, level + (level - twice) * 0.125 * h), 6) AS forecast_units
FROM stats, range(1, 5) AS r(h)
