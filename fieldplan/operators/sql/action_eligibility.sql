WITH
-- include: segment_chain
,
-- include: opportunity_chain
,
-- include: forecast_chain
,
-- include: plan_chain
SELECT account_id, territory, just_visited, visit_eligible, sample_eligible, sample_score, visit_urgency FROM acct_elig2
