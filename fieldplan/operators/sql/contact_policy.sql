WITH
-- include: segment_chain
, weights AS (
    SELECT * FROM (VALUES
        ('A', 'XLarge', 5, 12), ('A', 'Large', 4, 9), ('A', 'Medium', 3, 6), ('A', 'Small', 2, 3), ('A', 'Outliers', 1, 3),
        ('B', 'XLarge', 4, 8), ('B', 'Large', 3, 6), ('B', 'Medium', 2, 4), ('B', 'Small', 1, 2), ('B', 'Outliers', 1, 2),
        ('C', 'XLarge', 3, 4), ('C', 'Large', 2, 3), ('C', 'Medium', 1, 2), ('C', 'Small', 0, 1), ('C', 'Outliers', 0, 1)
    ) v(tier_group, size, talk_weight, visit_weight)
), freqs AS (
    SELECT * FROM (VALUES ('A', 30, 12, 8), ('B', 45, 12, 8), ('C', 60, 12, 12))
        v(tier_group, visit_every_days, education_every_months, sample_every_months)
)
SELECT l.account_id, l.tier_group, l.sales_size AS size,
       CAST(coalesce(w.talk_weight, 0) AS INTEGER) AS talk_weight,
       CAST(coalesce(w.visit_weight, 1) AS INTEGER) AS visit_weight,
       CAST(coalesce(f.visit_every_days, 60) AS INTEGER) AS visit_every_days,
       CAST(coalesce(f.education_every_months, 12) AS INTEGER) AS education_every_months,
       CAST(coalesce(f.sample_every_months, 12) AS INTEGER) AS sample_every_months
FROM ladder l
LEFT JOIN weights w ON w.tier_group = l.tier_group AND w.size = l.sales_size
LEFT JOIN freqs f ON f.tier_group = l.tier_group
