SELECT r.clinic_id, r.disease_category, r.species, d.account_name, d.territory_code
FROM production_report r
LEFT JOIN (SELECT DISTINCT account_id, account_name, territory_code FROM account_directory) d ON d.account_id = r.clinic_id
