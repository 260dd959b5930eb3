WITH
-- include: segment_chain
SELECT account_id, sales_label, sales_band, volume_band FROM banded
