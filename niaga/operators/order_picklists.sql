-- Per order and picklist: smallest picked line id and number of distinct lines.
SELECT d.salesorder_id, p.picklist_id, MIN(p.salesorder_detail_id) AS min_salesorder_detail_id,
       COUNT(DISTINCT p.salesorder_detail_id) AS n_lines
FROM picklist_detail p JOIN salesorder_detail d ON d.salesorder_detail_id = p.salesorder_detail_id
GROUP BY d.salesorder_id, p.picklist_id
