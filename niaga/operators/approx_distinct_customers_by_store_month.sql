-- Distinct buying contacts per store and month (exact; the job is exact below 1000 per group).
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, store_id, COUNT(DISTINCT contact_id) AS customers
FROM salesorder_header
WHERE is_paid IS TRUE AND is_canceled IS NOT TRUE AND contact_id IS NOT NULL
GROUP BY ALL
