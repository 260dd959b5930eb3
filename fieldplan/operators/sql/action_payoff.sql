WITH T AS (SELECT max(month) AS t FROM sales_spine),
months AS (SELECT account_id, month, max(tier) AS tier, coalesce(sum(sales), 0) AS sales FROM sales_spine GROUP BY ALL),
done AS (
    SELECT ship_to_account_number AS account_id, CAST(invoice_month_year AS DATE) AS month, sum(num_visit_calls) AS visit,
           sum(num_educations) AS education, sum(num_samples) AS sample, sum(num_tprs) AS tpr FROM field_activity GROUP BY ALL
), cases AS (
    SELECT m.*,
        (SELECT coalesce(sum(b.sales), 0) FROM months b WHERE b.account_id = m.account_id
            AND b.month BETWEEN m.month - INTERVAL 3 MONTH AND m.month - INTERVAL 1 MONTH) AS before,
        (SELECT coalesce(sum(b.sales), 0) FROM months b WHERE b.account_id = m.account_id
            AND b.month BETWEEN m.month + INTERVAL 1 MONTH AND m.month + INTERVAL 3 MONTH) AS after
    FROM months m, T
    WHERE m.month <= t - INTERVAL 3 MONTH
      AND EXISTS (SELECT 1 FROM months b WHERE b.account_id = m.account_id AND b.month <= m.month - INTERVAL 3 MONTH)
), marked AS (
    SELECT a.action, c.tier, c.before, c.after,
        coalesce(CASE a.action WHEN 'visit' THEN visit WHEN 'education' THEN education WHEN 'sample' THEN sample ELSE tpr END > 0, false) AS done
    FROM cases c CROSS JOIN (VALUES ('visit'), ('education'), ('sample'), ('tpr')) a(action)
    LEFT JOIN done d ON d.account_id = c.account_id AND d.month = c.month
)
SELECT action, tier, done, count(*) AS account_months, CAST(sum(before) AS DOUBLE) / 3 / count(*) AS sales_before,
       CAST(sum(after) AS DOUBLE) / 3 / count(*) AS sales_after
FROM marked GROUP BY ALL
