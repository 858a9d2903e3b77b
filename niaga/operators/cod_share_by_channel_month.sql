-- Share of cash-on-delivery orders per channel and month.
WITH o AS (
    SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, source,
           CASE WHEN payment_method = 'NON COD' THEN 0
                WHEN payment_method LIKE 'Cash_on_Delivery' OR payment_method = 'CashOnDelivery'
                  OR contains(payment_method, 'COD') OR contains(payment_method, 'Bayar di Tempat')
                  OR is_cod IS TRUE THEN 1 ELSE 0 END AS cod
    FROM salesorder_header
)
SELECT month, source, COUNT(*) AS orders, SUM(cod) AS cod_orders, SUM(cod) / COUNT(*) AS cod_share
FROM o GROUP BY ALL
