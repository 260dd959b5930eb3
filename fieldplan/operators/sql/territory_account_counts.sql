WITH
-- include: segment_chain
,
-- include: opportunity_chain
,
-- include: forecast_chain
,
-- include: plan_chain
SELECT territory, accounts, sampled_accounts FROM territory_counts
