WITH
-- include: segment_chain
SELECT account_id, tier, sales_size, volume_size FROM sized
