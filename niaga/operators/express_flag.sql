-- Express-booked flag from the booking number.
SELECT salesorder_id, CASE WHEN booking_no IS NULL OR booking_no = '' THEN 'Tidak' ELSE 'Ya' END AS is_kilat, booking_no
FROM salesorder_header
