-- Per order, hours between milestones.
WITH m AS (
    SELECT salesorder_id,
           MAX(CASE WHEN action_id = '900' THEN created_date END) AS rts_at,
           MAX(CASE WHEN action_id = '999' THEN created_date END) AS shp_at,
           MAX(CASE WHEN action_id = '120' THEN created_date END) AS paid_at,
           MAX(CASE WHEN action_id = '300' THEN created_date END) AS start_pick_at,
           MAX(CASE WHEN action_id = '800' THEN created_date END) AS finish_pack_at
    FROM salesorder_status GROUP BY salesorder_id
)
SELECT h.salesorder_id,
       (epoch_us(m.start_pick_at) - epoch_us(m.paid_at)) / 3600000000.0 AS paid_to_pick,
       (epoch_us(m.finish_pack_at) - epoch_us(m.start_pick_at)) / 3600000000.0 AS pick_to_pack,
       (epoch_us(m.rts_at) - epoch_us(m.finish_pack_at)) / 3600000000.0 AS pack_to_rts,
       (epoch_us(m.rts_at) - epoch_us(m.paid_at)) / 3600000000.0 AS paid_to_rts,
       (epoch_us(m.shp_at) - epoch_us(m.rts_at)) / 3600000000.0 AS rts_to_ship
FROM salesorder_header h LEFT JOIN m ON m.salesorder_id = h.salesorder_id
