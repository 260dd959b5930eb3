WITH
-- include: segment_chain
,
-- include: opportunity_chain
,
-- include: forecast_chain
,
-- include: plan_chain
SELECT account_id, territory, max(line_visit_score) AS visit_score FROM edu GROUP BY account_id, territory
