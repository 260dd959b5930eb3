-- Account segmentation for run date 2026-11-04: trailing window 2025-12-01 .. 2026-11-01,
-- run rates, pool cut-offs, sizes, assortment, quartile bands, activity and the growth ladder.
win AS (
    SELECT * FROM sales_spine WHERE month BETWEEN DATE '2025-12-01' AND DATE '2026-11-01'
),
latest AS (
    SELECT account_id, streak FROM (
        SELECT account_id, streak, row_number() OVER (
            PARTITION BY account_id
            ORDER BY month DESC, category DESC NULLS LAST, species DESC NULLS LAST, streak DESC NULLS LAST) AS rn
        FROM win) WHERE rn = 1
),
totals AS (
    SELECT account_id, max(tier) AS tier,
           CAST(sum(sales) AS DECIMAL(38,6)) AS sales_total,
           CAST(sum(volume) AS DECIMAL(38,6)) AS volume_total,
           CAST(count(DISTINCT category) AS BIGINT) AS breadth
    FROM win GROUP BY account_id
),
rates AS (
    SELECT t.account_id, t.tier, t.breadth, t.sales_total, t.volume_total, l.streak,
           CAST(least(coalesce(l.streak, 12), 12) AS INTEGER) AS active_months,
           CAST(t.sales_total AS DOUBLE) / NULLIF(CAST(least(coalesce(l.streak, 12), 12) AS DOUBLE), 0) AS sales_rate,
           CAST(t.volume_total AS DOUBLE) / NULLIF(CAST(least(coalesce(l.streak, 12), 12) AS DOUBLE), 0) AS volume_rate,
           CASE WHEN t.tier IN ('A', 'B') THEN 'AB' WHEN t.tier = 'C' THEN 'C' END AS pool
    FROM totals t JOIN latest l USING (account_id)
),
pools AS (
    SELECT * FROM (VALUES ('AB', 'sales'), ('AB', 'volume'), ('C', 'sales'), ('C', 'volume')) v(pool, measure)
),
pm AS (
    SELECT account_id, pool, 'sales' AS measure, sales_rate AS rate FROM rates WHERE pool IS NOT NULL
    UNION ALL
    SELECT account_id, pool, 'volume' AS measure, volume_rate AS rate FROM rates WHERE pool IS NOT NULL
),
oc AS (
    SELECT p.pool, p.measure, CASE WHEN p.pool = 'AB' THEN q.p95 ELSE q.p97 END AS cutoff
    FROM pools p LEFT JOIN (
        SELECT pool, measure, quantile_cont(rate, 0.95) AS p95, quantile_cont(rate, 0.97) AS p97
        FROM pm GROUP BY pool, measure) q USING (pool, measure)
),
sc AS (
    SELECT p.pool, p.measure,
           CASE WHEN p.pool = 'AB' THEN q.p33 ELSE q.p30 END AS cut1,
           CASE WHEN p.pool = 'AB' THEN q.p60 ELSE q.p70 END AS cut2,
           CASE WHEN p.pool = 'AB' THEN q.p90 END AS cut3
    FROM pools p LEFT JOIN (
        SELECT pm.pool, pm.measure,
               quantile_cont(rate, 0.33) AS p33, quantile_cont(rate, 0.60) AS p60, quantile_cont(rate, 0.90) AS p90,
               quantile_cont(rate, 0.30) AS p30, quantile_cont(rate, 0.70) AS p70
        FROM pm JOIN oc USING (pool, measure) WHERE rate < cutoff GROUP BY pm.pool, pm.measure) q USING (pool, measure)
),
sized AS (
    SELECT r.*,
        CASE WHEN r.pool IS NULL THEN NULL
             WHEN r.sales_rate >= so.cutoff THEN 'Outliers'
             WHEN r.sales_rate <= ss.cut1 THEN 'Small'
             WHEN r.sales_rate <= ss.cut2 THEN 'Medium'
             WHEN r.pool = 'AB' AND r.sales_rate <= ss.cut3 THEN 'Large'
             WHEN r.pool = 'AB' THEN 'XLarge' ELSE 'Large' END AS sales_size,
        CASE WHEN r.pool IS NULL THEN NULL
             WHEN r.volume_rate >= vo.cutoff THEN 'Outliers'
             WHEN r.volume_rate <= vs.cut1 THEN 'Small'
             WHEN r.volume_rate <= vs.cut2 THEN 'Medium'
             WHEN r.pool = 'AB' AND r.volume_rate <= vs.cut3 THEN 'Large'
             WHEN r.pool = 'AB' THEN 'XLarge' ELSE 'Large' END AS volume_size
    FROM rates r
    LEFT JOIN oc so ON so.pool = r.pool AND so.measure = 'sales'
    LEFT JOIN sc ss ON ss.pool = r.pool AND ss.measure = 'sales'
    LEFT JOIN oc vo ON vo.pool = r.pool AND vo.measure = 'volume'
    LEFT JOIN sc vs ON vs.pool = r.pool AND vs.measure = 'volume'
),
elig AS (
    SELECT *, coalesce((pool = 'AB' AND sales_size <> 'Outliers') OR (pool = 'C' AND sales_size = 'Large'), false)
              AS eligible
    FROM sized
),
bp AS (
    SELECT pool, sales_size, quantile_cont(breadth, 0.25) AS bp25 FROM elig WHERE eligible GROUP BY pool, sales_size
),
assorted AS (
    SELECT e.*, CASE WHEN NOT e.eligible THEN NULL
                     WHEN e.breadth <= b.bp25 THEN 'Reduce Assortment' ELSE 'Large Assortment' END AS assortment
    FROM elig e LEFT JOIN bp b ON b.pool = e.pool AND b.sales_size = e.sales_size
),
labelled AS (
    SELECT *, CASE WHEN assortment IS NOT NULL THEN sales_size || ' - ' || assortment ELSE sales_size END AS sales_label
    FROM assorted
),
sq AS (
    SELECT sales_label, quantile_cont(sales_rate, 0.25) AS p25, quantile_cont(sales_rate, 0.75) AS p75
    FROM labelled WHERE sales_label IS NOT NULL AND sales_label <> 'Outliers' GROUP BY sales_label
),
vq AS (
    SELECT volume_size, quantile_cont(volume_rate, 0.25) AS p25, quantile_cont(volume_rate, 0.75) AS p75
    FROM labelled WHERE volume_size IS NOT NULL AND volume_size <> 'Outliers' GROUP BY volume_size
),
banded AS (
    SELECT l.*,
        CASE WHEN l.sales_size = 'Outliers' THEN 'Outliers' WHEN l.sales_rate <= sq.p25 THEN 'Below 25th'
             WHEN l.sales_rate > sq.p75 THEN 'Above 75th' ELSE 'Between 25th-75th' END AS sales_band,
        CASE WHEN l.volume_size = 'Outliers' THEN 'Outliers' WHEN l.volume_rate <= vq.p25 THEN 'Below 25th'
             WHEN l.volume_rate > vq.p75 THEN 'Above 75th' ELSE 'Between 25th-75th' END AS volume_band
    FROM labelled l LEFT JOIN sq ON sq.sales_label = l.sales_label LEFT JOIN vq ON vq.volume_size = l.volume_size
),
act AS (
    SELECT ship_to_account_number AS account_id, TRY_CAST(invoice_month_year AS DATE) AS month,
           coalesce(CAST(num_visit_calls AS DECIMAL(18,3)), 0) AS visits,
           coalesce(CAST(num_educations AS DECIMAL(18,3)), 0) AS educations,
           coalesce(CAST(num_samples AS DECIMAL(18,3)), 0) AS samples,
           coalesce(CAST(num_tprs AS DECIMAL(18,3)), 0) AS tprs
    FROM field_activity
),
act_sum AS (
    SELECT account_id,
           CAST(sum(visits) AS DECIMAL(28,3)) AS total_visits, CAST(sum(educations) AS DECIMAL(28,3)) AS total_educations,
           CAST(sum(samples) AS DECIMAL(28,3)) AS total_samples, CAST(sum(tprs) AS DECIMAL(28,3)) AS total_tprs,
           max(CASE WHEN visits > 0 THEN month END) AS last_visit,
           max(CASE WHEN educations > 0 THEN month END) AS last_education,
           max(CASE WHEN samples > 0 THEN month END) AS last_sample,
           max(CASE WHEN tprs > 0 THEN month END) AS last_tpr
    FROM act GROUP BY account_id
),
segs AS (
    SELECT b.account_id, b.tier, coalesce(b.sales_rate, 0.0) AS sales_rate, coalesce(b.volume_rate, 0.0) AS volume_rate,
           b.sales_size, b.volume_size, b.sales_band, b.volume_band,
           a.total_visits, a.total_educations, a.total_samples, a.total_tprs,
           a.last_visit, a.last_education, a.last_sample, a.last_tpr
    FROM banded b LEFT JOIN act_sum a USING (account_id)
),
grouped AS (
    SELECT *, CASE WHEN tier IN ('A', 'B') THEN tier ELSE 'C' END AS tier_group FROM segs
),
ladder AS (
    SELECT account_id, tier, tier_group, sales_size, sales_band,
        CASE WHEN sales_band = 'Above 75th' AND sales_size = 'Outliers' AND tier_group = 'C' THEN 'B'
             WHEN sales_band = 'Above 75th' AND sales_size = 'Outliers' AND tier_group = 'B' THEN 'A'
             ELSE tier_group END AS next_sales_tier_group,
        CASE WHEN sales_band = 'Above 75th' AND sales_size = 'Small' THEN 'Medium'
             WHEN sales_band = 'Above 75th' AND sales_size = 'Medium' THEN 'Large'
             WHEN sales_band = 'Above 75th' AND sales_size IN ('Large', 'XLarge') THEN 'Outliers'
             WHEN sales_band = 'Above 75th' AND sales_size = 'Outliers' AND tier_group IN ('C', 'B') THEN 'Small'
             ELSE sales_size END AS next_sales_size,
        CASE WHEN sales_band = 'Below 25th' THEN 'Between 25th-75th'
             WHEN sales_band = 'Between 25th-75th' THEN 'Above 75th'
             WHEN sales_band = 'Above 75th' AND sales_size = 'Outliers' AND tier_group = 'A' THEN 'Above 75th'
             WHEN sales_band = 'Above 75th' THEN 'Below 25th'
             ELSE sales_band END AS next_sales_band,
        volume_size, volume_band,
        CASE WHEN volume_band = 'Above 75th' AND volume_size = 'Outliers' AND tier_group = 'C' THEN 'B'
             WHEN volume_band = 'Above 75th' AND volume_size = 'Outliers' AND tier_group = 'B' THEN 'A'
             ELSE tier_group END AS next_volume_tier_group,
        CASE WHEN volume_band = 'Above 75th' AND volume_size = 'Small' THEN 'Medium'
             WHEN volume_band = 'Above 75th' AND volume_size = 'Medium' THEN 'Large'
             WHEN volume_band = 'Above 75th' AND volume_size IN ('Large', 'XLarge') THEN 'Outliers'
             WHEN volume_band = 'Above 75th' AND volume_size = 'Outliers' AND tier_group IN ('C', 'B') THEN 'Small'
             ELSE volume_size END AS next_volume_size,
        CASE WHEN volume_band = 'Below 25th' THEN 'Between 25th-75th'
             WHEN volume_band = 'Between 25th-75th' THEN 'Above 75th'
             WHEN volume_band = 'Above 75th' AND volume_size = 'Outliers' AND tier_group = 'A' THEN 'Above 75th'
             WHEN volume_band = 'Above 75th' THEN 'Below 25th'
             ELSE volume_band END AS next_volume_band
    FROM grouped
)
