-- Each order's printable address with contact fallbacks and channel blanking.
WITH p AS (
    SELECT h.salesorder_id, h.source,
           COALESCE(h.shipping_address, c.s_address) AS street, COALESCE(h.shipping_area, c.s_area) AS area,
           COALESCE(h.shipping_city, c.s_city) AS city, COALESCE(h.shipping_province, c.s_province) AS province,
           COALESCE(h.shipping_post_code, c.s_post_code) AS post_code, h.shipping_country AS country
    FROM salesorder_header h LEFT JOIN contact c ON c.contact_id = h.contact_id
), q AS (
    SELECT salesorder_id,
           CASE WHEN source = 0 THEN '' ELSE street END AS street,
           CASE WHEN source = 64 THEN '' ELSE ', ' || area END AS area,
           CASE WHEN source = 64 THEN '' ELSE city END AS city,
           CASE WHEN source = 64 THEN '' ELSE ', ' || province END AS province,
           CASE WHEN source = 64 THEN '' ELSE ', ' || post_code END AS post_code,
           CASE WHEN source = 64 THEN '' ELSE country END AS country
    FROM p
)
SELECT salesorder_id,
       concat_ws(' ', concat_ws(' ', street, area), concat_ws(' ', city, province, post_code), country) AS full_address
FROM q
