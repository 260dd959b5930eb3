WITH
-- include: segment_chain
, t AS (SELECT max(month) AS T FROM sales_spine)
SELECT s.account_id, s.category, s.species, s.tier, CAST(t.T + to_months(h) AS DATE) AS forecast_month,
       CAST(month(t.T + to_months(h)) AS INTEGER) AS cal_month, l.tier_group, l.sales_size, l.volume_size
FROM (SELECT DISTINCT account_id, category, species, tier FROM sales_spine) s
CROSS JOIN t CROSS JOIN range(1, 13) r(h)
LEFT JOIN ladder l ON l.account_id = s.account_id
