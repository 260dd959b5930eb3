WITH
-- include: segment_chain
,
-- include: opportunity_chain
SELECT account_id, category, species, ly_sales, ly_volume FROM prior
