WITH loads AS (
    SELECT account_id, category, species, month, date_trunc('month', loaded_at) AS load, loaded_at, sales, volume FROM sales_spine
), firsts AS (
    SELECT account_id, category, species, month, min(load) AS first_load FROM loads GROUP BY ALL
)
SELECT l.account_id, l.category, l.species, l.month,
       CAST(sum(sales) AS DECIMAL(38, 6)) AS sales, CAST(sum(volume) AS DECIMAL(38, 6)) AS volume,
       CAST(sum(sales) FILTER (WHERE load = first_load) AS DECIMAL(38, 6)) AS first_sales,
       count(DISTINCT load) > 1 AS restated, max(loaded_at) AS last_loaded_at
FROM loads l JOIN firsts f ON l.account_id = f.account_id AND l.month = f.month
     AND l.category IS NOT DISTINCT FROM f.category AND l.species IS NOT DISTINCT FROM f.species
GROUP BY l.account_id, l.category, l.species, l.month
