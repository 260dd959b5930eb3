WITH
-- include: segment_chain
,
-- include: opportunity_chain
SELECT tier_group, sales_size, category, species, peer_avg, peer_share FROM peer
