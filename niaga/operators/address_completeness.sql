-- Per channel, orders lacking each address part after the contact fallback.
WITH p AS (
    SELECT h.source,
           COALESCE(h.shipping_address, c.s_address) AS street, COALESCE(h.shipping_area, c.s_area) AS area,
           COALESCE(h.shipping_city, c.s_city) AS city, COALESCE(h.shipping_province, c.s_province) AS province,
           COALESCE(h.shipping_post_code, c.s_post_code) AS post_code
    FROM salesorder_header h LEFT JOIN contact c ON c.contact_id = h.contact_id
)
SELECT source, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE street IS NULL OR trim(street) = '') AS no_street,
       COUNT(*) FILTER (WHERE area IS NULL OR trim(area) = '') AS no_area,
       COUNT(*) FILTER (WHERE city IS NULL OR trim(city) = '') AS no_city,
       COUNT(*) FILTER (WHERE province IS NULL OR trim(province) = '') AS no_province,
       COUNT(*) FILTER (WHERE post_code IS NULL OR trim(post_code) = '') AS no_post_code
FROM p GROUP BY source
