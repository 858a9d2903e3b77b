-- Payment type, COD-check flag and pickup code per order.
SELECT salesorder_id,
       CASE WHEN payment_method = 'NON COD' THEN 'non cod'
            WHEN payment_method LIKE 'Cash_on_Delivery' OR payment_method = 'CashOnDelivery'
              OR contains(payment_method, 'COD') OR contains(payment_method, 'Bayar di Tempat')
              OR is_cod IS TRUE THEN 'cod'
            ELSE 'non cod' END AS payment_type,
       CASE WHEN json_valid(extra_info) AND json_extract_string(extra_info, '$.cod_mutual_check') IN ('true', 'on')
            THEN 'Yes' ELSE 'No' END AS is_cod_check,
       COALESCE(CASE WHEN json_valid(extra_info) THEN json_extract_string(extra_info, '$.pickup_code') END, '') AS pick_code
FROM salesorder_header
