-- One row per order in the status log with the latest time of each of nine codes.
SELECT salesorder_id,
       MAX(CASE WHEN action_id = '900' THEN created_date END) AS rts_at,
       MAX(CASE WHEN action_id = '999' THEN created_date END) AS shp_at,
       MAX(CASE WHEN action_id = '50' THEN created_date END) AS cncl_at,
       MAX(CASE WHEN action_id = '912' THEN created_date END) AS cmplt_at,
       MAX(CASE WHEN action_id = '120' THEN created_date END) AS paid_at,
       MAX(CASE WHEN action_id = '300' THEN created_date END) AS start_pick_at,
       MAX(CASE WHEN action_id = '600' THEN created_date END) AS finish_pick_at,
       MAX(CASE WHEN action_id = '700' THEN created_date END) AS start_pack_at,
       MAX(CASE WHEN action_id = '800' THEN created_date END) AS finish_pack_at
FROM salesorder_status
GROUP BY salesorder_id
