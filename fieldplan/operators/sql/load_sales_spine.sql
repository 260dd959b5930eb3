SELECT account_id, tier, month, category, species, CAST(sales AS DECIMAL(38,6)) AS sales,
       CAST(volume AS DECIMAL(38,6)) AS volume, CAST(account_sales AS DECIMAL(38,6)) AS account_sales,
       CAST(account_volume AS DECIMAL(38,6)) AS account_volume, account_status, status, streak, loaded_at
FROM sales_spine
