-- Per order line, package weight (else the group's) times quantity.
SELECT d.salesorder_detail_id, d.item_id,
       CAST(COALESCE(i.package_weight, i.group_package_weight) * d.qty_in_base AS DECIMAL(38,8)) AS berat
FROM salesorder_detail d JOIN item i ON i.item_id = d.item_id
