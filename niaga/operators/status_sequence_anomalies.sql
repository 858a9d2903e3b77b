-- Orders whose milestones occur out of order, one row per broken rule.
WITH m AS (
    SELECT salesorder_id,
           MAX(CASE WHEN action_id = '900' THEN created_date END) AS rts_at,
           MAX(CASE WHEN action_id = '999' THEN created_date END) AS shp_at,
           MAX(CASE WHEN action_id = '50' THEN created_date END) AS cncl_at,
           MAX(CASE WHEN action_id = '120' THEN created_date END) AS paid_at,
           MAX(CASE WHEN action_id = '300' THEN created_date END) AS start_pick_at,
           MAX(CASE WHEN action_id = '800' THEN created_date END) AS finish_pack_at
    FROM salesorder_status GROUP BY salesorder_id
)
SELECT salesorder_id, 'pick_before_paid' AS rule FROM m WHERE start_pick_at < paid_at
UNION ALL SELECT salesorder_id, 'pack_before_pick' FROM m WHERE finish_pack_at < start_pick_at
UNION ALL SELECT salesorder_id, 'rts_before_pack' FROM m WHERE rts_at < finish_pack_at
UNION ALL SELECT salesorder_id, 'ship_before_rts' FROM m WHERE shp_at < rts_at
UNION ALL SELECT salesorder_id, 'shipped_and_cancelled' FROM m WHERE shp_at IS NOT NULL AND cncl_at IS NOT NULL
