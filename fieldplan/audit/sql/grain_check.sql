SELECT (SELECT count(DISTINCT clinic_id) FROM production_report) AS accounts,
       (SELECT min(n) FROM (SELECT count(*) AS n FROM production_report GROUP BY clinic_id)) AS min_rows,
       (SELECT max(n) FROM (SELECT count(*) AS n FROM production_report GROUP BY clinic_id)) AS max_rows,
       (SELECT count(DISTINCT clinic_territory) FROM production_report) AS territories
