WITH
-- include: segment_chain
, b AS (
    SELECT l.tier_group, l.sales_size, s.category, s.species, CAST(month(s.month) AS INTEGER) AS cal_month,
           sum(s.sales) AS sales, sum(s.volume) AS volume
    FROM sales_spine s JOIN ladder l USING (account_id)
    WHERE s.status IN ('Active', 'New', 'Recover') AND s.category IS NOT NULL AND s.species IS NOT NULL
      AND l.sales_size IS NOT NULL
    GROUP BY l.tier_group, l.sales_size, s.category, s.species, cal_month
)
SELECT tier_group, sales_size, category, species, cal_month,
       CAST(sales AS DOUBLE) / NULLIF(CAST(sum(sales) OVER (PARTITION BY tier_group, sales_size, category, species) AS DOUBLE), 0) AS sales_share,
       CAST(volume AS DOUBLE) / NULLIF(CAST(sum(volume) OVER (PARTITION BY tier_group, sales_size, category, species) AS DOUBLE), 0) AS volume_share
FROM b
