WITH t AS (SELECT max(month) AS T FROM sales_spine),
sums AS (
    SELECT s.account_id, s.category, s.species, sum(s.sales) AS line_sales
    FROM sales_spine s, t WHERE s.month > CAST(t.T - INTERVAL 12 MONTH AS DATE) AND s.month <= t.T
    GROUP BY s.account_id, s.category, s.species
)
SELECT account_id, category, species,
       CASE WHEN sum(line_sales) OVER (PARTITION BY account_id) > 0
            THEN CAST(line_sales AS DOUBLE) / CAST(sum(line_sales) OVER (PARTITION BY account_id) AS DOUBLE)
            ELSE 0.0 END AS share
FROM sums
