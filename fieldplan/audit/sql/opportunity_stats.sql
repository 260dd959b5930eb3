WITH p AS (
    SELECT CASE WHEN regexp_full_match(trim(monthly_opportunity), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN CAST(trim(monthly_opportunity) AS DOUBLE) END AS x,
           CASE WHEN regexp_full_match(trim(monthly_opportunity_volume), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN CAST(trim(monthly_opportunity_volume) AS DOUBLE) END AS v
    FROM production_report
), modes AS (
    SELECT 'zero' AS mode, coalesce(x, 0.0) AS y, v FROM p
    UNION ALL
    SELECT 'skip' AS mode, x AS y, v FROM p
)
SELECT mode, avg(y) AS mean, quantile_cont(y, 0.5) AS median, max(y) AS max,
       100.0 * count(*) FILTER (WHERE y = 0) / count(*) AS pct_zero,
       100.0 * count(*) FILTER (WHERE v IS NOT NULL AND v <> 0) / count(*) AS pct_volume
FROM modes GROUP BY mode
