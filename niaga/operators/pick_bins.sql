-- Per order line and picklist: picklist number and date, greatest bin code.
SELECT d.salesorder_id, p.picklist_id, p.salesorder_detail_id, MAX(p.picklist_no) AS picklist_no,
       MAX(p.picklist_created_date) AS pick_date, MAX(p.bin_final_code) AS bin_final_code
FROM picklist_detail p JOIN salesorder_detail d ON d.salesorder_detail_id = p.salesorder_detail_id
GROUP BY d.salesorder_id, p.picklist_id, p.salesorder_detail_id
