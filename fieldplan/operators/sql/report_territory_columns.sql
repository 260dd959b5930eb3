SELECT DISTINCT s.account_id AS clinic_id, d.territory_code AS clinic_territory, s.territory AS clinic_sales_rep_or_tm
FROM action_summary s LEFT JOIN account_directory d ON s.account_id = d.account_id
WHERE s.territory IS NOT NULL AND s.account_id IN (SELECT account_id FROM sales_spine)
