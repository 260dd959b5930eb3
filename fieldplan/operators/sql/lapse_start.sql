WITH
-- include: segment_chain
,
-- include: opportunity_chain
SELECT account_id, category, species, lapse_start FROM lapse
