-- Per invoice line: rounded amounts, charges prorated by gross share within the
-- invoice number, and net sales, in exact integer arithmetic.
-- Amounts become integer counts of 1e-4 units; gross is in 1e-8 units.
WITH lines AS (
    SELECT d.invoice_detail_id, h.invoice_no, d.price, d.qty_in_base, d.disc_amount, d.tax_amount,
           h.sub_total, h.total_disc, h.add_disc, h.add_fee, h.service_fee, h.shipping_cost, h.insurance_cost,
           CAST(d.price * 10000 AS HUGEINT) * CAST(d.qty_in_base * 10000 AS HUGEINT) AS g8
    FROM invoice_detail d JOIN invoice_header h ON h.invoice_id = d.invoice_id
), totals AS (
    SELECT invoice_no, SUM(g8) AS t8 FROM lines GROUP BY invoice_no
), parts AS (
    SELECT l.*, t.t8,
           CAST(COALESCE(l.add_fee, 0) * 10000 AS HUGEINT) + CAST(COALESCE(l.shipping_cost, 0) * 10000 AS HUGEINT)
         + CAST(COALESCE(l.insurance_cost, 0) * 10000 AS HUGEINT) - CAST(COALESCE(l.add_disc, 0) * 10000 AS HUGEINT)
         - CAST(COALESCE(l.service_fee, 0) * 10000 AS HUGEINT) AS k4,
           l.g8 - CAST(l.disc_amount * 10000 AS HUGEINT) * 10000 + CAST(l.tax_amount * 10000 AS HUGEINT) * 10000 AS base8
    FROM lines l LEFT JOIN totals t USING (invoice_no)
), shares AS (
    SELECT p.*,
        CASE WHEN g8 IS NOT NULL AND t8 <> 0 THEN
            SIGN(CAST(COALESCE(service_fee, 0) * 10000 AS HUGEINT) * g8) * SIGN(t8)
            * ((2 * ABS(CAST(COALESCE(service_fee, 0) * 10000 AS HUGEINT) * g8) + ABS(t8)) // (2 * ABS(t8))) END AS service4,
        CASE WHEN g8 IS NOT NULL AND t8 <> 0 THEN
            SIGN(CAST(COALESCE(add_fee, 0) * 10000 AS HUGEINT) * g8) * SIGN(t8)
            * ((2 * ABS(CAST(COALESCE(add_fee, 0) * 10000 AS HUGEINT) * g8) + ABS(t8)) // (2 * ABS(t8))) END AS add_fee4,
        CASE WHEN g8 IS NOT NULL AND t8 <> 0 THEN
            SIGN(CAST(COALESCE(shipping_cost, 0) * 10000 AS HUGEINT) * g8) * SIGN(t8)
            * ((2 * ABS(CAST(COALESCE(shipping_cost, 0) * 10000 AS HUGEINT) * g8) + ABS(t8)) // (2 * ABS(t8))) END AS shipping4,
        CASE WHEN g8 IS NOT NULL AND t8 <> 0 THEN
            SIGN(CAST(COALESCE(insurance_cost, 0) * 10000 AS HUGEINT) * g8) * SIGN(t8)
            * ((2 * ABS(CAST(COALESCE(insurance_cost, 0) * 10000 AS HUGEINT) * g8) + ABS(t8)) // (2 * ABS(t8))) END AS insurance4,
        CASE WHEN base8 IS NOT NULL AND t8 <> 0 THEN
            SIGN(base8 * t8 + k4 * 10000 * g8) * SIGN(t8)
            * ((2 * ABS(base8 * t8 + k4 * 10000 * g8) + ABS(t8 * 1000000)) // (2 * ABS(t8 * 1000000))) END AS net2
    FROM parts p
)
SELECT invoice_detail_id, invoice_no,
       CAST(ROUND(COALESCE(price, 0)) AS DECIMAL(38,0)) AS unit_price,
       CAST(ROUND(COALESCE(qty_in_base, 0)) AS DECIMAL(38,0)) AS qty,
       CAST(ROUND(COALESCE(disc_amount, 0)) AS DECIMAL(38,0)) AS discount,
       CAST(ROUND(COALESCE(tax_amount, 0)) AS DECIMAL(38,0)) AS tax,
       CAST(ROUND(price * qty_in_base - COALESCE(disc_amount, 0)) AS DECIMAL(38,0)) AS line_total,
       CAST(CAST(service4 AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(38,4)) AS service_fee,
       CAST(CAST(add_fee4 AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(38,4)) AS add_fee,
       CAST(CAST(shipping4 AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(38,4)) AS shipping_cost,
       CAST(CAST(insurance4 AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(38,4)) AS insurance_cost,
       CAST(CAST(net2 AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) AS net_sales
FROM shares
