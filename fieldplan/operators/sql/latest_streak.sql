WITH
-- include: segment_chain
SELECT account_id, streak FROM latest
