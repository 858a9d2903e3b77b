-- Item pairs in at least max(3, ceil(0.0005 * baskets)) of the baskets with two or more distinct items.
WITH b AS (SELECT DISTINCT salesorder_id, item_id FROM salesorder_detail WHERE item_id IS NOT NULL),
multi AS (SELECT salesorder_id FROM b GROUP BY salesorder_id HAVING COUNT(*) >= 2),
n AS (SELECT COUNT(*) AS baskets, GREATEST(3, CAST(ceil(0.0005 * COUNT(*)) AS BIGINT)) AS threshold FROM multi),
mb AS (SELECT * FROM b WHERE salesorder_id IN (SELECT salesorder_id FROM multi)),
pairs AS (
    SELECT x.item_id AS item_a, y.item_id AS item_b, COUNT(*) AS orders
    FROM mb x JOIN mb y ON x.salesorder_id = y.salesorder_id AND x.item_id < y.item_id
    GROUP BY ALL
)
SELECT item_a, item_b, orders, orders / n.baskets AS support
FROM pairs, n WHERE orders >= n.threshold
