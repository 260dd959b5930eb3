WITH
-- include: segment_chain
,
-- include: opportunity_chain
SELECT account_id, category, species, lost_sales, lost_volume FROM baseline
