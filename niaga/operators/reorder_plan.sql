-- Demand of the 90 days before the end of 2025, stock at that time, and what is missing for 30 days of cover.
WITH comps AS (
    SELECT i.item_id, u.c.item_id AS comp_id, u.c.qty AS comp_qty
    FROM item i, UNNEST(i.components) AS u(c)
    WHERE i.is_bundle IS TRUE AND u.c.item_id IN (SELECT item_id FROM item WHERE item_code IS NOT NULL)
), moves AS (
    SELECT h.location_id, d.item_id, d.qty_in_base AS sold, NULL AS held
    FROM salesorder_detail d JOIN salesorder_header h ON h.salesorder_id = d.salesorder_id
    WHERE h.is_paid IS TRUE AND h.is_canceled IS NOT TRUE AND d.qty_in_base IS NOT NULL
      AND h.transaction_date >= TIMESTAMPTZ '2025-10-02 00:00:00+00' AND h.transaction_date < TIMESTAMPTZ '2025-12-31 00:00:00+00'
    UNION ALL
    SELECT location_id, item_id, NULL, qty FROM item_movement WHERE created_date < TIMESTAMPTZ '2025-12-31 00:00:00+00'
), parts AS (
    SELECT m.location_id, COALESCE(c.comp_id, m.item_id) AS item_id,
           CASE WHEN c.comp_id IS NULL THEN m.sold ELSE m.sold * c.comp_qty END AS sold,
           CASE WHEN c.comp_id IS NULL THEN m.held ELSE m.held * c.comp_qty END AS held
    FROM moves m LEFT JOIN comps c ON c.item_id = m.item_id
), totals AS (
    SELECT location_id, item_id, CAST(COALESCE(SUM(sold), 0) AS DECIMAL(38,8)) AS units_sold,
           CAST(COALESCE(SUM(held), 0) AS DECIMAL(38,8)) AS on_hand
    FROM parts GROUP BY ALL
), missing AS (
    SELECT *, CAST(units_sold * 100000000 AS HUGEINT) * 30 - CAST(on_hand * 100000000 AS HUGEINT) * 90 AS m FROM totals
)
SELECT location_id, item_id, units_sold, on_hand,
       CASE WHEN units_sold > 0 THEN 90 * GREATEST(CAST(on_hand AS DOUBLE), 0) / CAST(units_sold AS DOUBLE) END AS days_of_cover,
       CAST(CASE WHEN m > 0 THEN (m + 8999999999) // 9000000000 ELSE 0 END AS BIGINT) AS reorder_qty
FROM missing
