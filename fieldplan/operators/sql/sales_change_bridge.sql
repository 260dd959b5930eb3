WITH T AS (SELECT max(month) AS t FROM sales_spine),
places AS (SELECT account_id, max(territory) AS territory FROM action_summary GROUP BY account_id),
series AS (
    SELECT account_id, category, species,
        coalesce(sum(sales) FILTER (WHERE month < t - INTERVAL 11 MONTH), 0)::DOUBLE AS s0,
        coalesce(sum(sales) FILTER (WHERE month >= t - INTERVAL 11 MONTH), 0)::DOUBLE AS s1,
        coalesce(sum(volume) FILTER (WHERE month < t - INTERVAL 11 MONTH), 0)::DOUBLE AS v0,
        coalesce(sum(volume) FILTER (WHERE month >= t - INTERVAL 11 MONTH), 0)::DOUBLE AS v1
    FROM sales_spine, T WHERE month >= t - INTERVAL 23 MONTH GROUP BY ALL
), kinds AS (
    SELECT *, CASE WHEN s0 > 0 AND v0 > 0 THEN 1 ELSE 0 END + CASE WHEN s1 > 0 AND v1 > 0 THEN 2 ELSE 0 END AS kind FROM series
)
SELECT territory, category, species, sum(s0) AS sales_before, sum(s1) AS sales_after,
    coalesce(sum(s1 - s0) FILTER (WHERE kind = 2), 0) AS gained, coalesce(sum(s1 - s0) FILTER (WHERE kind = 1), 0) AS lost,
    coalesce(sum((v1 - v0) * s0 / v0) FILTER (WHERE kind = 3), 0) AS volume_effect,
    coalesce(sum(s1 - s0 * v1 / v0) FILTER (WHERE kind = 3), 0) AS price_effect,
    coalesce(sum(s1 - s0) FILTER (WHERE kind = 0), 0) AS other
FROM kinds LEFT JOIN places USING (account_id) GROUP BY ALL
