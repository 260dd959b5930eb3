WITH cols AS (
    SELECT table_name, CAST(count(*) AS INTEGER) AS column_count,
           string_agg(column_name, ', ' ORDER BY ordinal_position) AS columns
    FROM information_schema.columns
    WHERE table_name IN ('sales_spine', 'field_activity', 'action_summary', 'account_directory', 'prior_pool',
                         'production_report')
    GROUP BY table_name
), counts AS (
    SELECT 'sales_spine' AS table_name, count(*) AS row_count FROM sales_spine
    UNION ALL SELECT 'field_activity', count(*) FROM field_activity
    UNION ALL SELECT 'action_summary', count(*) FROM action_summary
    UNION ALL SELECT 'account_directory', count(*) FROM account_directory
    UNION ALL SELECT 'prior_pool', count(*) FROM prior_pool
    UNION ALL SELECT 'production_report', count(*) FROM production_report
)
SELECT c.table_name, n.row_count, c.column_count, c.columns FROM cols c JOIN counts n USING (table_name)
