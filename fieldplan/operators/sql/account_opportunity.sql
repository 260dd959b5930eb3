WITH
-- include: segment_chain
,
-- include: opportunity_chain
SELECT account_id, category, species, tier_group, sales_size, status, avg_sales, peer_avg, is_top, expected_sales, opportunity, opportunity_volume, ly_sales FROM opp
