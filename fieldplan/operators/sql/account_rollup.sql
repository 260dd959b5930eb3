WITH
-- include: segment_chain
,
-- include: opportunity_chain
,
-- include: forecast_chain
,
-- include: plan_chain
SELECT account_id, account_name, territory, tier, tier_group, size, total_opportunity, total_opportunity_volume, days_since_visit, months_since_sample, CAST(visit_every_days AS INTEGER) AS visit_every_days, CAST(sample_every_months AS INTEGER) AS sample_every_months, visit_score FROM rollup
