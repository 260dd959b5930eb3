WITH
-- include: segment_chain
SELECT pool, measure, cut1, cut2, cut3 FROM sc
