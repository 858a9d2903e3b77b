-- Per channel and month: seller shipping cost against buyer shipping paid (paid, active orders).
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, source, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE shipping_cost IS NOT NULL AND buyer_shipping_cost IS NOT NULL) AS orders_both,
       CAST(COALESCE(SUM(shipping_cost), 0) AS DECIMAL(38,4)) AS shipping_cost,
       CAST(COALESCE(SUM(buyer_shipping_cost), 0) AS DECIMAL(38,4)) AS buyer_shipping_cost,
       CAST(COALESCE(SUM(buyer_shipping_cost), 0) - COALESCE(SUM(shipping_cost), 0) AS DECIMAL(38,4)) AS gap
FROM salesorder_header WHERE is_paid IS TRUE AND is_canceled IS NOT TRUE
GROUP BY ALL
