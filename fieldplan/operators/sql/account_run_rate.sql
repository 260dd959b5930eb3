WITH
-- include: segment_chain
SELECT account_id, tier, active_months, sales_rate, volume_rate FROM rates
