WITH b AS (
    SELECT account_id, category, species, CAST(month(month) AS INTEGER) AS cal_month,
           sum(sales) AS sales, sum(volume) AS volume
    FROM sales_spine
    WHERE status IN ('Active', 'New', 'Recover') AND account_id IS NOT NULL AND category IS NOT NULL AND species IS NOT NULL
    GROUP BY account_id, category, species, cal_month
)
SELECT account_id, category, species, cal_month,
       CAST(sales AS DOUBLE) / NULLIF(CAST(sum(sales) OVER (PARTITION BY account_id, category, species) AS DOUBLE), 0) AS sales_share,
       CAST(volume AS DOUBLE) / NULLIF(CAST(sum(volume) OVER (PARTITION BY account_id, category, species) AS DOUBLE), 0) AS volume_share
FROM b
