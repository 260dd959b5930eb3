-- Scoring and allocation of the planning month T + 12, run date 2026-11-04.
plan AS (SELECT * FROM final WHERE horizon = 12),
weights AS (
    SELECT * FROM (VALUES
        ('A', 'XLarge', 5, 12), ('A', 'Large', 4, 9), ('A', 'Medium', 3, 6), ('A', 'Small', 2, 3), ('A', 'Outliers', 1, 3),
        ('B', 'XLarge', 4, 8), ('B', 'Large', 3, 6), ('B', 'Medium', 2, 4), ('B', 'Small', 1, 2), ('B', 'Outliers', 1, 2),
        ('C', 'XLarge', 3, 4), ('C', 'Large', 2, 3), ('C', 'Medium', 1, 2), ('C', 'Small', 0, 1), ('C', 'Outliers', 0, 1)
    ) v(tier_group, size, talk_weight, visit_weight)
),
freqs AS (
    SELECT * FROM (VALUES ('A', 30, 12, 8), ('B', 45, 12, 8), ('C', 60, 12, 12))
        v(tier_group, visit_every_days, education_every_months, sample_every_months)
),
rec AS (
    SELECT p.*,
        CAST(coalesce(date_diff('day', p.last_visit, DATE '2026-11-04'), 365) AS INTEGER) AS days_since_visit,
        coalesce(date_diff('day', p.last_education, DATE '2026-11-04'), 365) / 30.0 AS months_since_education,
        coalesce(date_diff('day', p.last_sample, DATE '2026-11-04'), 365) / 30.0 AS months_since_sample,
        coalesce(f.visit_every_days, 60) AS visit_every_days,
        coalesce(f.education_every_months, 12) AS education_every_months,
        coalesce(f.sample_every_months, 12) AS sample_every_months
    FROM plan p LEFT JOIN freqs f ON f.tier_group = p.tier_group
),
line_feat AS (
    SELECT *, expected_12m_sales / 2.0 AS expected_6m,
        CASE WHEN ly_month_sales > 0 THEN 100.0 * (expected_12m_sales / 12.0 - ly_month_sales) / ly_month_sales
             ELSE 0.0 END AS growth,
        CASE WHEN ly_month_sales > 0 THEN 100.0 * (avg_s - ly_month_sales) / ly_month_sales ELSE 0.0 END AS trend,
        CASE WHEN upper(status) = 'NEW' THEN 100 ELSE 0 END AS new
    FROM rec
),
pct AS (
    SELECT *,
        100.0 * cume_dist() OVER (PARTITION BY territory, tier_group ORDER BY expected_6m ASC NULLS LAST) AS pct_expected,
        100.0 * cume_dist() OVER (PARTITION BY territory, tier_group ORDER BY growth ASC NULLS LAST) AS pct_growth,
        100.0 * cume_dist() OVER (PARTITION BY territory, tier_group ORDER BY trend ASC NULLS LAST) AS pct_trend,
        100.0 * cume_dist() OVER (PARTITION BY territory, tier_group ORDER BY new ASC NULLS LAST) AS pct_new
    FROM line_feat
),
based AS (SELECT *, (pct_expected + pct_growth + pct_trend + pct_new) / 4.0 AS base FROM pct),
raw AS (
    SELECT *, (base + CASE WHEN months_since_education / education_every_months >= 1
                           THEN 40.0 * (least(months_since_education / education_every_months, 1.5) - 1.0)
                           ELSE 0.0 END) * cbrt(greatest(monthly_opportunity, 0.0)) AS raw_score
    FROM based
),
normed AS (
    SELECT *, CASE WHEN max(raw_score) OVER (PARTITION BY territory) > 0
                   THEN 100.0 * raw_score / max(raw_score) OVER (PARTITION BY territory) ELSE 0.0 END AS norm
    FROM raw
),
edu AS (
    SELECT *, CASE WHEN norm < 25.0 OR expected_6m < 300.0 THEN 0.0 ELSE norm END AS education_score,
           monthly_opportunity * greatest(1.0 + growth / 100.0, 0.1)
               * (days_since_visit / visit_every_days) * (days_since_visit / visit_every_days) AS line_visit_score
    FROM normed
),
quotas AS (
    SELECT territory,
           CAST(ceil(count(DISTINCT CASE WHEN education_score > 0 THEN account_id END) * 0.17) AS BIGINT) AS quota
    FROM edu GROUP BY territory
),
alloc AS (
    SELECT e.*, q.quota, coalesce(e.education_score > 0, false) AND e.rn <= q.quota AS selected
    FROM (SELECT *, row_number() OVER (PARTITION BY territory, coalesce(education_score > 0, false)
                                       ORDER BY education_score DESC NULLS LAST, account_id, category ASC NULLS LAST,
                                                species ASC NULLS LAST, tier ASC NULLS LAST) AS rn
          FROM edu) e
    LEFT JOIN quotas q ON q.territory IS NOT DISTINCT FROM e.territory
),
names AS (SELECT DISTINCT account_id, account_name FROM account_directory),
best_visit AS (
    SELECT account_id, territory, max(line_visit_score) AS visit_score FROM edu WHERE territory IS NOT NULL GROUP BY account_id, territory
),
rollup AS (
    SELECT e.account_id, n.account_name, e.territory, e.tier, e.tier_group, e.size,
           sum(e.monthly_opportunity) AS total_opportunity, sum(e.monthly_opportunity_volume) AS total_opportunity_volume,
           max(e.days_since_visit) AS days_since_visit, max(e.months_since_sample) AS months_since_sample,
           max(e.visit_every_days) AS visit_every_days, max(e.sample_every_months) AS sample_every_months,
           max(b.visit_score) AS visit_score
    FROM edu e LEFT JOIN names n ON n.account_id = e.account_id LEFT JOIN best_visit b ON b.account_id = e.account_id AND b.territory = e.territory
    WHERE e.territory IS NOT NULL
    GROUP BY e.account_id, n.account_name, e.territory, e.tier, e.tier_group, e.size
),
acct_elig AS (
    SELECT r.*,
        r.days_since_visit < 14 AS just_visited,
        r.days_since_visit >= 0.85 * r.visit_every_days AS visit_eligible,
        coalesce(round(r.months_since_sample * 30) >= ceil(0.85 * r.sample_every_months * 30)
                 AND coalesce(p.in_sample_pool_recently, 0) <> 1, false) AS sample_eligible
    FROM rollup r LEFT JOIN prior_pool p ON p.account_id = r.account_id
),
acct_elig2 AS (
    SELECT *, CASE WHEN sample_eligible THEN total_opportunity / 6.0 END AS sample_score,
           CAST(days_since_visit AS DOUBLE) / visit_every_days AS visit_urgency
    FROM acct_elig
),
winners AS (
    SELECT DISTINCT account_id, territory FROM (
        SELECT *, row_number() OVER (PARTITION BY territory ORDER BY sample_score DESC NULLS LAST, account_id) AS rn
        FROM acct_elig2 WHERE sample_eligible) WHERE rn <= 14
),
acts AS (
    SELECT e.*, w.account_id IS NOT NULL AS sample,
           CASE WHEN e.just_visited THEN 'POST-VISIT FOLLOW-UP' ELSE 'FOLLOW-UP' END
               || CASE WHEN w.account_id IS NOT NULL THEN ' + SAMPLE' ELSE '' END AS account_action
    FROM acct_elig2 e LEFT JOIN winners w ON w.account_id = e.account_id AND w.territory = e.territory
),
share_sums AS (
    SELECT s.account_id, s.category, s.species, sum(s.sales) AS line_sales
    FROM sales_spine s, t WHERE s.month > CAST(t.T - INTERVAL 12 MONTH AS DATE) AND s.month <= t.T
    GROUP BY s.account_id, s.category, s.species
),
shares AS (
    SELECT account_id, category, species,
           CASE WHEN sum(line_sales) OVER (PARTITION BY account_id) > 0
                THEN CAST(line_sales AS DOUBLE) / CAST(sum(line_sales) OVER (PARTITION BY account_id) AS DOUBLE)
                ELSE 0.0 END AS share
    FROM share_sums
),
chosen AS (SELECT account_id, category, species, max(CAST(selected AS INTEGER)) AS sel FROM alloc GROUP BY ALL),
lines AS (
    SELECT a.account_id, a.account_name, a.territory, a.tier, a.tier_group, a.size, a.sample, a.total_opportunity,
           a.total_opportunity_volume, l.category, l.species, l.status, l.monthly_opportunity,
           l.monthly_opportunity_volume, l.expected_12m_sales, l.expected_12m_volume,
           coalesce(sh.share, 0.0) AS share,
           CASE WHEN coalesce(c.sel, 0) = 1 AND a.sample THEN 'EDUCATION + SAMPLE'
                WHEN coalesce(c.sel, 0) = 1 THEN 'EDUCATION' ELSE a.account_action END AS action
    FROM acts a
    LEFT JOIN edu l ON l.account_id = a.account_id AND l.territory = a.territory
    LEFT JOIN chosen c ON c.account_id = a.account_id AND c.category = l.category AND c.species IS NOT DISTINCT FROM l.species
    LEFT JOIN shares sh ON sh.account_id = a.account_id AND sh.category = l.category
        AND sh.species IS NOT DISTINCT FROM l.species
),
flagged AS (
    SELECT *, CASE WHEN upper(action) LIKE '%EDUCATION%' THEN 1 ELSE 0 END AS education_flag,
           CASE WHEN sample THEN 1 ELSE 0 END AS sample_flag
    FROM lines
),
kinds AS (
    SELECT *, CASE WHEN education_flag = 1 AND sample_flag = 1 THEN 'Education + Sample'
                   WHEN education_flag = 1 THEN 'Education' WHEN sample_flag = 1 THEN 'Sample' ELSE 'Talk' END AS x
    FROM flagged
),
classified AS (
    SELECT *,
        CASE WHEN share > 0.5 THEN 'Maintain — Dominant Category'
             WHEN share > 0.1 AND monthly_opportunity <= 0 THEN 'Maintain — Established Category, No Opportunity'
             WHEN share > 0.1 THEN x || ' - Growth Opportunity — Established Category'
             WHEN monthly_opportunity <= 0 THEN 'Talk — No Opportunity'
             WHEN lower(status) = 'active' AND share >= 0.01 THEN x || ' - Growth Opportunity — Emerging Category'
             WHEN lower(status) = 'active' THEN x || ' - Low Penetration Opportunity'
             WHEN x <> 'Talk' OR share >= 0.01 THEN x || ' - New Category Opportunity — Not Yet Established'
             ELSE 'Talk - New Category Opportunity - Introduction' END AS classification
    FROM kinds
),
account_ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY account_id ORDER BY monthly_opportunity DESC NULLS LAST, category ASC NULLS LAST,
                           species ASC NULLS LAST, territory ASC NULLS LAST, account_name ASC NULLS LAST) AS rank_in_account
    FROM classified
),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY territory, category, species ORDER BY monthly_opportunity DESC NULLS LAST,
                           account_id, account_name ASC NULLS LAST, rank_in_account) AS rank_in_territory
    FROM account_ranked
),
territory_counts AS (
    SELECT territory, count(DISTINCT account_id) AS accounts,
           count(DISTINCT CASE WHEN sample_flag = 1 THEN account_id END) AS sampled_accounts
    FROM flagged WHERE territory IS NOT NULL GROUP BY territory
)
