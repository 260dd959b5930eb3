WITH
-- include: segment_chain
,
-- include: opportunity_chain
,
-- include: forecast_chain
SELECT account_id, category, species, tier, tier_group, size, forecast_month, status, territory, total_visits,
       total_educations, total_samples, last_visit, last_education, last_sample, expected_12m_sales, ly_month_sales,
       ly_total_sales, monthly_opportunity, monthly_opportunity_volume
FROM final
