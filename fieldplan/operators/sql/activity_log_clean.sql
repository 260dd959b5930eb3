WITH
-- include: segment_chain
SELECT account_id, month, visits, educations, samples, tprs FROM act
