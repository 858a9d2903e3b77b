-- Per channel, month and stage: orders that reached the stage, and all orders.
WITH m AS (
    SELECT salesorder_id,
           MAX(CASE WHEN action_id = '900' THEN created_date END) AS rts,
           MAX(CASE WHEN action_id = '999' THEN created_date END) AS shp,
           MAX(CASE WHEN action_id = '50' THEN created_date END) AS cncl,
           MAX(CASE WHEN action_id = '912' THEN created_date END) AS cmplt,
           MAX(CASE WHEN action_id = '120' THEN created_date END) AS paid,
           MAX(CASE WHEN action_id = '300' THEN created_date END) AS start_pick,
           MAX(CASE WHEN action_id = '600' THEN created_date END) AS finish_pick,
           MAX(CASE WHEN action_id = '700' THEN created_date END) AS start_pack,
           MAX(CASE WHEN action_id = '800' THEN created_date END) AS finish_pack
    FROM salesorder_status GROUP BY salesorder_id
), g AS (
    SELECT CAST(date_trunc('month', h.transaction_date) AS DATE) AS month, h.source, COUNT(*) AS total_orders,
           COUNT(rts) AS rts, COUNT(shp) AS shp, COUNT(cncl) AS cncl, COUNT(cmplt) AS cmplt, COUNT(paid) AS paid,
           COUNT(start_pick) AS start_pick, COUNT(finish_pick) AS finish_pick, COUNT(start_pack) AS start_pack,
           COUNT(finish_pack) AS finish_pack
    FROM salesorder_header h LEFT JOIN m ON m.salesorder_id = h.salesorder_id GROUP BY ALL
)
SELECT month, source, stage, orders, total_orders
FROM g UNPIVOT INCLUDE NULLS (orders FOR stage IN (rts, shp, cncl, cmplt, paid, start_pick, finish_pick, start_pack, finish_pack))
