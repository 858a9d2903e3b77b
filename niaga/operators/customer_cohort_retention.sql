-- Customers by month of first paid order and how many order again in each later month.
WITH a AS (
    SELECT DISTINCT contact_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month
    FROM salesorder_header
    WHERE contact_id IS NOT NULL AND contact_id <> 1 AND is_paid IS TRUE AND is_canceled IS NOT TRUE
), c AS (SELECT contact_id, MIN(month) AS cohort_month FROM a GROUP BY ALL),
s AS (
    SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since, COUNT(*) AS customers
    FROM a JOIN c USING (contact_id) GROUP BY ALL
)
SELECT s.cohort_month, s.months_since, s.customers, z.customers AS cohort_size
FROM s JOIN s AS z ON z.cohort_month = s.cohort_month AND z.months_since = 0
