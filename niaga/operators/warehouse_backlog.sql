-- Open paid orders per warehouse and age band at 2025-12-31 00:00 UTC.
WITH closed AS (
    SELECT DISTINCT salesorder_id FROM salesorder_status
    WHERE action_id IN ('900', '999', '912', '50') AND created_date <= TIMESTAMPTZ '2025-12-31 00:00:00+00'
), o AS (
    SELECT h.location_id,
           floor((epoch_us(TIMESTAMPTZ '2025-12-31 00:00:00+00') - epoch_us(h.transaction_date)) / 86400000000.0) AS days
    FROM salesorder_header h
    WHERE h.is_paid IS TRUE AND h.is_canceled IS NOT TRUE AND h.transaction_date <= TIMESTAMPTZ '2025-12-31 00:00:00+00'
      AND h.salesorder_id NOT IN (SELECT salesorder_id FROM closed)
)
SELECT location_id,
       CASE WHEN days < 2 THEN '0-1' WHEN days < 4 THEN '2-3' WHEN days < 8 THEN '4-7' ELSE '8+' END AS age_band,
       COUNT(*) AS open_orders
FROM o GROUP BY ALL
