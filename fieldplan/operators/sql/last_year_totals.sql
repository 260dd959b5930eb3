WITH t AS (SELECT max(month) AS T FROM sales_spine),
tiers AS (SELECT account_id, category, species, count(*) AS n_tiers
          FROM (SELECT DISTINCT account_id, category, species, tier FROM sales_spine) GROUP BY account_id, category, species),
yr AS (
    SELECT s.account_id, s.category, s.species, sum(s.sales) AS sales, sum(s.volume) AS volume
    FROM sales_spine s, t WHERE s.month BETWEEN CAST(t.T - INTERVAL 11 MONTH AS DATE) AND t.T
    GROUP BY s.account_id, s.category, s.species
)
SELECT n.account_id, n.category, n.species,
       CAST(coalesce(y.sales, 0) AS DOUBLE) * n.n_tiers AS ly_total_sales,
       CAST(coalesce(y.volume, 0) AS DOUBLE) * n.n_tiers AS ly_total_volume
FROM tiers n LEFT JOIN yr y ON y.account_id = n.account_id AND y.category = n.category
    AND y.species IS NOT DISTINCT FROM n.species
