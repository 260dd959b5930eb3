WITH
-- include: segment_chain
,
-- include: opportunity_chain
SELECT account_id, category, species, status FROM status_t
