WITH
-- include: segment_chain
,
-- include: opportunity_chain
,
-- include: forecast_chain
,
-- include: plan_chain
SELECT account_id, account_name, category, species, territory, action, CAST(education_flag AS INTEGER) AS education_flag, CAST(sample_flag AS INTEGER) AS sample_flag, share FROM flagged
