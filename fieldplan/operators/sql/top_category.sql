WITH
-- include: segment_chain
,
-- include: opportunity_chain
SELECT account_id, category, species, avg_sales FROM top
