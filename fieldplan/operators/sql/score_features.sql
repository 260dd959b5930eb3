WITH
-- include: segment_chain
,
-- include: opportunity_chain
,
-- include: forecast_chain
,
-- include: plan_chain
SELECT account_id, category, species, territory, tier_group, expected_6m, growth, trend, CAST(new AS INTEGER) AS new FROM line_feat
