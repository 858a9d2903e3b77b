-- Per latest overlay: 1 when its shipping service names a same-day or international-like service.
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
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY salesorder_id ORDER BY requested_at DESC, request_id DESC, record_no DESC) AS rn
    FROM recs WHERE salesorder_id IS NOT NULL
)
SELECT salesorder_id, shipping_service,
       CASE WHEN contains(lower(shipping_service), 'sameday') OR contains(lower(shipping_service), 'int') THEN 1 ELSE 0 END
           AS is_instant
FROM ranked WHERE rn = 1
