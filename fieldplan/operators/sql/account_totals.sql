WITH
-- include: segment_chain
SELECT account_id, tier, sales_total, volume_total, breadth FROM totals
