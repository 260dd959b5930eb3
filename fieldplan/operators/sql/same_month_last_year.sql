WITH t AS (SELECT max(month) AS T FROM sales_spine),
series AS (SELECT DISTINCT account_id, category, species FROM sales_spine),
cal AS (SELECT CAST(t.T + to_months(h) AS DATE) AS forecast_month FROM t, range(1, 13) r(h)),
monthly AS (
    SELECT account_id, category, species, month, sum(sales) AS sales, sum(volume) AS volume
    FROM sales_spine GROUP BY account_id, category, species, month
)
SELECT s.account_id, s.category, s.species, c.forecast_month,
       CAST(coalesce(m.sales, 0) AS DOUBLE) AS ly_month_sales, CAST(coalesce(m.volume, 0) AS DOUBLE) AS ly_month_volume
FROM series s CROSS JOIN cal c
LEFT JOIN monthly m ON m.account_id = s.account_id AND m.category = s.category
    AND m.species IS NOT DISTINCT FROM s.species AND m.month = CAST(c.forecast_month - INTERVAL 12 MONTH AS DATE)
