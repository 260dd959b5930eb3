SELECT count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_spine)) AS exact_repeats,
       (SELECT count(*) FROM (SELECT account_id, category, species, month FROM sales_spine
                              GROUP BY ALL HAVING count(*) > 1)) AS multi_row_series_months,
       count(*) FILTER (WHERE species IS NULL) AS null_species,
       count(*) FILTER (WHERE tier IS NULL) AS null_tier,
       count(*) FILTER (WHERE sales IS NULL) AS null_sales,
       count(*) FILTER (WHERE volume IS NULL) AS null_volume,
       count(*) FILTER (WHERE status NOT IN ('Active', 'New', 'Recover', 'Lost', 'Long term lost', 'Never happened')
                        AND lower(status) IN ('active', 'new', 'recover', 'lost', 'long term lost', 'never happened'))
           AS off_case_status,
       count(*) FILTER (WHERE day(month) <> 1) AS not_first_of_month,
       count(*) FILTER (WHERE sales < 0) AS negative_sales
FROM sales_spine
