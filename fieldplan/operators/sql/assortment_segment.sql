WITH
-- include: segment_chain
SELECT account_id, breadth, assortment FROM assorted
