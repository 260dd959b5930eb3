WITH
-- include: segment_chain
SELECT * FROM ladder
