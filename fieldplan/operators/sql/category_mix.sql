WITH
-- include: segment_chain
,
-- include: opportunity_chain
SELECT account_id, category, species, avg_sales, total_sales, share_sales, avg_volume, total_volume, share_volume FROM mix
