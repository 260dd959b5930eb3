WITH t AS (SELECT max(month) AS T FROM sales_spine)
SELECT CAST(h AS INTEGER) AS horizon, CAST(t.T + to_months(h) AS DATE) AS forecast_month,
       CAST(month(t.T + to_months(h)) AS INTEGER) AS cal_month
FROM t, range(1, 13) r(h)
