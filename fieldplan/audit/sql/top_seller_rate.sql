WITH top_share AS (
    SELECT clinic_id, disease_category AS top_category, species AS top_species FROM (
        SELECT *, row_number() OVER (PARTITION BY clinic_id ORDER BY disease_category_share_pct DESC NULLS LAST,
                                     disease_category ASC NULLS LAST, species ASC NULLS LAST) AS rn
        FROM production_report) WHERE rn = 1
)
SELECT count(*) AS rows,
       count(*) FILTER (WHERE r.disease_category IS NOT DISTINCT FROM t.top_category
                        AND r.species IS NOT DISTINCT FROM t.top_species) AS matches,
       100.0 * count(*) FILTER (WHERE r.disease_category IS NOT DISTINCT FROM t.top_category
                                AND r.species IS NOT DISTINCT FROM t.top_species) / NULLIF(count(*), 0) AS rate_pct
FROM production_report r LEFT JOIN top_share t USING (clinic_id)
WHERE r.opportunity_ranking_within_clinic = 1
