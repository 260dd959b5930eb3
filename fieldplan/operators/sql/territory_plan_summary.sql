WITH
-- include: segment_chain
,
-- include: opportunity_chain
,
-- include: forecast_chain
,
-- include: plan_chain
SELECT territory, count(DISTINCT account_id) AS accounts, count(*) AS lines,
       count(*) FILTER (WHERE education_flag = 1) AS education_lines,
       count(DISTINCT CASE WHEN education_flag = 1 THEN account_id END) AS education_accounts,
       count(DISTINCT CASE WHEN sample_flag = 1 THEN account_id END) AS sampled_accounts,
       100.0 * count(DISTINCT CASE WHEN education_flag = 1 THEN account_id END) / count(DISTINCT account_id) AS education_account_pct,
       sum(monthly_opportunity) AS total_monthly_opportunity
FROM (
    SELECT territory, account_id, category, species, max(education_flag) AS education_flag, max(sample_flag) AS sample_flag,
           max(monthly_opportunity) AS monthly_opportunity
    FROM flagged GROUP BY territory, account_id, category, species
) GROUP BY territory
