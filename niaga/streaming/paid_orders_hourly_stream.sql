-- Paid orders and grand totals per UTC hour and channel.
SELECT date_trunc('hour', transaction_date) AS hour, source, COUNT(*) AS orders,
       CAST(SUM(grand_total) AS DECIMAL(38,4)) AS grand_total
FROM salesorder_header WHERE is_paid IS TRUE GROUP BY ALL
