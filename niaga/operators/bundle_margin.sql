-- Net sales of bundle lines against the average cost of their components, in exact integer arithmetic.
-- Amounts become integer counts of 1e-4 units; gross is in 1e-8 units, line costs in 1e-12 units.
WITH lines AS (
    SELECT d.item_id, d.qty_in_base, h.salesorder_no, h.is_paid, h.is_canceled,
           CAST(date_trunc('month', h.transaction_date) AS DATE) AS month,
           CAST(d.price * 10000 AS HUGEINT) * CAST(d.qty_in_base * 10000 AS HUGEINT) AS g8,
           CAST(d.tax_amount * 10000 AS HUGEINT) * 10000 - CAST(d.disc_amount * 10000 AS HUGEINT) * 10000 AS x8,
           CAST((COALESCE(h.add_fee, 0) + COALESCE(h.shipping_cost, 0) + COALESCE(h.insurance_cost, 0)
                 - COALESCE(h.add_disc, 0) - COALESCE(h.service_fee, 0)) * 10000 AS HUGEINT) AS k4
    FROM salesorder_detail d JOIN salesorder_header h ON h.salesorder_id = d.salesorder_id
), totals AS (
    SELECT salesorder_no, SUM(g8) AS t8 FROM lines GROUP BY salesorder_no
), unit_costs AS (
    SELECT item_id, CAST(list_sum(average_costs) * 10000 AS HUGEINT) AS cost4
    FROM item
), bundle_costs AS (
    SELECT i.item_id, CASE WHEN BOOL_AND(k.cost4 IS NOT NULL) THEN SUM(CAST(u.c.qty * 10000 AS HUGEINT) * CAST(k.cost4 AS HUGEINT)) END AS cost8
    FROM item i, UNNEST(i.components) AS u(c) JOIN unit_costs k ON k.item_id = u.c.item_id
    WHERE i.is_bundle IS TRUE AND u.c.item_id IN (SELECT item_id FROM item WHERE item_code IS NOT NULL)
    GROUP BY i.item_id
), priced AS (
    SELECT l.month, l.item_id,
           CASE WHEN t8 <> 0 AND g8 + x8 IS NOT NULL THEN
               SIGN((g8 + x8) * t8 + k4 * 10000 * g8) * SIGN(t8)
               * ((2 * ABS((g8 + x8) * t8 + k4 * 10000 * g8) + ABS(t8 * 1000000)) // (2 * ABS(t8 * 1000000))) END AS net2,
           CAST(l.qty_in_base * 10000 AS HUGEINT) * CAST(b.cost8 AS HUGEINT) AS cost12
    FROM lines l JOIN totals t USING (salesorder_no) LEFT JOIN bundle_costs b ON b.item_id = l.item_id
    WHERE l.is_paid IS TRUE AND l.is_canceled IS NOT TRUE AND l.item_id IN (SELECT item_id FROM item WHERE is_bundle)
), sums AS (
    SELECT month, item_id, COUNT(*) AS lines, COUNT(net2 + cost12) AS costed_lines, SUM(net2) AS net2, SUM(cost12) AS cost12,
           SUM(CAST(net2 AS HUGEINT) * 10000000000 - cost12) AS margin12
    FROM priced GROUP BY ALL
)
SELECT month, item_id, lines, costed_lines,
       CAST(CAST(net2 AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) AS net_sales,
       CAST(CAST(SIGN(cost12) * ((ABS(cost12) + 50000000) // 100000000) AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(38,4)) AS component_cost,
       CAST(CAST(SIGN(margin12) * ((ABS(margin12) + 50000000) // 100000000) AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(38,4)) AS margin
FROM sums
