-- Each order's periods of one status, in order of time.
WITH events AS (
    SELECT DISTINCT salesorder_id, action_id, created_date FROM salesorder_status WHERE created_date IS NOT NULL
), marked AS (
    SELECT *, LAG(action_id) OVER (PARTITION BY salesorder_id ORDER BY created_date, action_id) AS before FROM events
)
SELECT salesorder_id, ROW_NUMBER() OVER w AS period_no, action_id, created_date AS valid_from,
       LEAD(created_date) OVER w AS valid_to
FROM marked WHERE before IS NULL OR before <> action_id
WINDOW w AS (PARTITION BY salesorder_id ORDER BY created_date, action_id)
