WITH
-- include: segment_chain
SELECT * FROM act_sum
