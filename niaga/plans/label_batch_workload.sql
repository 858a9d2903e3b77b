-- Per label request: orders named and known, lines, units, weight, distinct bins and picklists.
WITH recs AS (
    WITH r AS (
        SELECT request_id, requested_at, CAST(json_extract(payload, '$[*]') AS JSON[]) AS elems
        FROM label_request
        WHERE json_valid(payload) AND json_type(payload) = 'ARRAY'
    ), ok AS (
        SELECT * FROM r WHERE len(elems) = 0 OR list_bool_and(list_transform(elems, lambda x: json_type(x) = 'OBJECT'))
    ), e AS (
        SELECT request_id, requested_at, u.ord AS record_no, u.elem FROM ok, UNNEST(elems) WITH ORDINALITY AS u(elem, ord)
    )
    SELECT request_id, requested_at, CAST(record_no AS INTEGER) AS record_no,
           CASE WHEN regexp_full_match(json_extract_string(elem, '$.salesorder_id'), '[0-9]+')
                THEN TRY_CAST(json_extract_string(elem, '$.salesorder_id') AS BIGINT) END AS salesorder_id,
           json_extract_string(elem, '$.city_code') AS city_code,
           json_extract_string(elem, '$.district_code') AS district_code,
           json_extract_string(elem, '$.shipping_service') AS shipping_service,
           json_extract_string(elem, '$.logo_dropoff') AS logo_dropoff,
           json_extract_string(elem, '$.logo_delivery') AS logo_delivery,
           json_extract_string(elem, '$.masked_customer_name') AS masked_customer_name,
           json_extract_string(elem, '$.masked_customer_phone') AS masked_customer_phone
    FROM e
), r AS (
    SELECT DISTINCT request_id, requested_at, salesorder_id FROM recs WHERE salesorder_id IS NOT NULL
), rl AS (
    SELECT r.*, d.salesorder_detail_id, d.item_id, d.qty_in_base
    FROM r LEFT JOIN salesorder_detail d ON d.salesorder_id = r.salesorder_id
), m AS (
    SELECT rl.request_id, rl.requested_at, COUNT(DISTINCT rl.salesorder_id) AS orders,
           COUNT(DISTINCT CASE WHEN rl.salesorder_detail_id IS NOT NULL THEN rl.salesorder_id END) AS known_orders,
           COUNT(rl.salesorder_detail_id) AS lines, CAST(SUM(rl.qty_in_base) AS DECIMAL(38,4)) AS units,
           CAST(SUM(COALESCE(i.package_weight, i.group_package_weight) * rl.qty_in_base) AS DECIMAL(38,8)) AS weight
    FROM rl LEFT JOIN item i ON i.item_id = rl.item_id GROUP BY ALL
), p AS (
    SELECT rl.request_id, COUNT(DISTINCT pd.bin_final_code) AS bins, COUNT(DISTINCT pd.picklist_id) AS picklists
    FROM rl JOIN picklist_detail pd ON pd.salesorder_detail_id = rl.salesorder_detail_id GROUP BY ALL
)
SELECT m.*, COALESCE(p.bins, 0) AS bins, COALESCE(p.picklists, 0) AS picklists
FROM m LEFT JOIN p ON p.request_id = m.request_id
