WITH
-- include: segment_chain
,
-- include: opportunity_chain
,
-- include: forecast_chain
SELECT account_id, category, species, tier, forecast_month, status, expected_12m_sales, ly_month_sales,
       monthly_opportunity, monthly_opportunity_volume
FROM fc
