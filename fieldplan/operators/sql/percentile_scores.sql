WITH
-- include: segment_chain
,
-- include: opportunity_chain
,
-- include: forecast_chain
,
-- include: plan_chain
SELECT account_id, category, species, territory, pct_expected, pct_growth, pct_trend, pct_new, base FROM based
