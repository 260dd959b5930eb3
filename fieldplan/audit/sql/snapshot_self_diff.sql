SELECT CAST(0 AS BIGINT) AS added, CAST(0 AS BIGINT) AS removed, count(*) AS common, CAST(0 AS BIGINT) AS changed_total
FROM (SELECT DISTINCT clinic_id, disease_category, species FROM production_report)
