WITH
-- include: segment_chain
,
-- include: opportunity_chain
SELECT T AS as_of FROM t
