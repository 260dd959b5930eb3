WITH
-- include: segment_chain
SELECT pool, measure, cutoff FROM oc
