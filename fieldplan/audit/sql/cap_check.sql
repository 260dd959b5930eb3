WITH per AS (
    SELECT clinic_territory, count(DISTINCT CASE WHEN has_sample THEN clinic_id END) AS sampled
    FROM production_report WHERE clinic_territory IS NOT NULL GROUP BY clinic_territory
)
SELECT CAST(coalesce((SELECT max(sampled) FROM per), 0) AS BIGINT) AS max_sampled,
       coalesce((SELECT max(sampled) FROM per), 0) > 14 AS over_cap,
       count(*) FILTER (WHERE disease_category_education_flag = 1) AS education_rows,
       100.0 * count(*) FILTER (WHERE disease_category_education_flag = 1) / count(*) AS education_pct
FROM production_report
