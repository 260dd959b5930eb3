-- Twelve-month phasing: scaffold of every series and tier ever seen, peer and own curves, last year's months.
sm AS (
    SELECT account_id, category, species, month, sum(sales) AS sales, sum(volume) AS volume
    FROM sales_spine GROUP BY account_id, category, species, month
),
buying AS (
    SELECT account_id, category, species, CAST(month(month) AS INTEGER) AS cal_month,
           sum(sales) AS sales, sum(volume) AS volume
    FROM sales_spine
    WHERE status IN ('Active', 'New', 'Recover') AND account_id IS NOT NULL AND category IS NOT NULL AND species IS NOT NULL
    GROUP BY account_id, category, species, cal_month
),
own_curve AS (
    SELECT account_id, category, species, cal_month,
           CAST(sales AS DOUBLE) / NULLIF(CAST(sum(sales) OVER (PARTITION BY account_id, category, species) AS DOUBLE), 0) AS sales_share,
           CAST(volume AS DOUBLE) / NULLIF(CAST(sum(volume) OVER (PARTITION BY account_id, category, species) AS DOUBLE), 0) AS volume_share
    FROM buying
),
peer_buying AS (
    SELECT l.tier_group, l.sales_size, b.category, b.species, b.cal_month, sum(b.sales) AS sales, sum(b.volume) AS volume
    FROM buying b JOIN ladder l USING (account_id) WHERE l.sales_size IS NOT NULL
    GROUP BY l.tier_group, l.sales_size, b.category, b.species, b.cal_month
),
peer_curve AS (
    SELECT tier_group, sales_size, category, species, cal_month,
           CAST(sales AS DOUBLE) / NULLIF(CAST(sum(sales) OVER (PARTITION BY tier_group, sales_size, category, species) AS DOUBLE), 0) AS sales_share,
           CAST(volume AS DOUBLE) / NULLIF(CAST(sum(volume) OVER (PARTITION BY tier_group, sales_size, category, species) AS DOUBLE), 0) AS volume_share
    FROM peer_buying
),
last_month AS (
    SELECT account_id, category, species, max(month) AS latest_month FROM sales_spine GROUP BY account_id, category, species
),
last_status AS (
    SELECT l.account_id, l.category, l.species, max(s.status) AS status
    FROM last_month l JOIN sales_spine s ON s.account_id = l.account_id AND s.category = l.category
        AND s.species IS NOT DISTINCT FROM l.species AND s.month = l.latest_month
    GROUP BY l.account_id, l.category, l.species
),
tier_counts AS (
    SELECT account_id, category, species, count(*) AS n_tiers
    FROM (SELECT DISTINCT account_id, category, species, tier FROM sales_spine) GROUP BY account_id, category, species
),
ly_year AS (
    SELECT s.account_id, s.category, s.species, sum(s.sales) AS sales, sum(s.volume) AS volume
    FROM sales_spine s, t WHERE s.month BETWEEN CAST(t.T - INTERVAL 11 MONTH AS DATE) AND t.T
    GROUP BY s.account_id, s.category, s.species
),
scaffold AS (
    SELECT s.account_id, s.category, s.species, s.tier, CAST(h AS INTEGER) AS horizon,
           CAST(t.T + to_months(h) AS DATE) AS forecast_month, CAST(month(t.T + to_months(h)) AS INTEGER) AS cal_month,
           l.tier_group, l.sales_size, l.volume_size
    FROM (SELECT DISTINCT account_id, category, species, tier FROM sales_spine) s
    CROSS JOIN t CROSS JOIN range(1, 13) r(h)
    LEFT JOIN ladder l ON l.account_id = s.account_id
),
fc_in AS (
    SELECT sc.*, ls.status,
           coalesce(o.opportunity, 0.0) AS opp, coalesce(o.opportunity_volume, 0.0) AS opp_vol,
           coalesce(o.avg_sales, 0.0) AS avg_s, coalesce(o.avg_volume, 0.0) AS avg_v,
           coalesce(pc.sales_share, 0.0) AS peer_s, coalesce(pc.volume_share, 0.0) AS peer_v,
           coalesce(oc.sales_share, 0.0) AS own_s, coalesce(oc.volume_share, 0.0) AS own_v,
           CAST(coalesce(m.sales, 0) AS DOUBLE) AS ly_month_sales, CAST(coalesce(m.volume, 0) AS DOUBLE) AS ly_month_volume,
           CAST(coalesce(y.sales, 0) AS DOUBLE) * tc.n_tiers AS ly_total_sales
    FROM scaffold sc
    LEFT JOIN last_status ls ON ls.account_id = sc.account_id AND ls.category = sc.category
        AND ls.species IS NOT DISTINCT FROM sc.species
    LEFT JOIN opp o ON o.account_id = sc.account_id AND o.category = sc.category AND o.species IS NOT DISTINCT FROM sc.species
    LEFT JOIN peer_curve pc ON pc.tier_group = sc.tier_group AND pc.sales_size = sc.sales_size
        AND pc.category = sc.category AND pc.species = sc.species AND pc.cal_month = sc.cal_month
    LEFT JOIN own_curve oc ON oc.account_id = sc.account_id AND oc.category = sc.category AND oc.species = sc.species
        AND oc.cal_month = sc.cal_month
    LEFT JOIN sm m ON m.account_id = sc.account_id AND m.category = sc.category AND m.species IS NOT DISTINCT FROM sc.species
        AND m.month = CAST(sc.forecast_month - INTERVAL 12 MONTH AS DATE)
    LEFT JOIN ly_year y ON y.account_id = sc.account_id AND y.category = sc.category AND y.species IS NOT DISTINCT FROM sc.species
    LEFT JOIN tier_counts tc ON tc.account_id = sc.account_id AND tc.category = sc.category
        AND tc.species IS NOT DISTINCT FROM sc.species
),
fc AS (
    SELECT *,
        greatest(CASE WHEN status IN ('Lost', 'Long term lost') THEN expected_12m_sales / 12.0 - ly_month_sales
                      WHEN status = 'Never happened' THEN opp_12m_sales * peer_s
                      ELSE opp_12m_sales * (0.5 * peer_s + 0.5 * own_s) END, 0.0) AS monthly_opportunity,
        greatest(CASE WHEN status IN ('Lost', 'Long term lost') THEN expected_12m_volume / 12.0 - ly_month_volume
                      WHEN status = 'Never happened' THEN opp_12m_volume * peer_v
                      ELSE opp_12m_volume * (0.5 * peer_v + 0.5 * own_v) END, 0.0) AS monthly_opportunity_volume
    FROM (SELECT *, (opp + avg_s) * 12.0 AS expected_12m_sales, (opp_vol + avg_v) * 12.0 AS expected_12m_volume,
                 opp * 12.0 AS opp_12m_sales, opp_vol * 12.0 AS opp_12m_volume FROM fc_in)
),
final AS (
    SELECT fc.*, a.territory, a.total_visits, a.total_educations, a.total_samples, a.last_visit, a.last_education,
           a.last_sample,
           CASE WHEN fc.sales_size LIKE '%-%' THEN split_part(fc.sales_size, '-', 2) ELSE fc.sales_size END AS size
    FROM fc LEFT JOIN action_summary a ON a.account_id = fc.account_id
)
