SELECT account_id, tier, month, category, species, CAST(sales AS DECIMAL(38,6)) AS sales,
       CAST(volume AS DECIMAL(38,6)) AS volume, status, streak
FROM sales_spine WHERE month BETWEEN DATE '2025-12-01' AND DATE '2026-11-01'
