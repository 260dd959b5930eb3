-- Opportunity sizing anchored on T, the latest data month.
t AS (SELECT max(month) AS T FROM sales_spine),
trail AS (
    SELECT s.account_id, s.category, s.species, sum(s.sales) AS sales_sum, sum(s.volume) AS volume_sum,
           CAST(sum(s.sales) AS DOUBLE) / 12.0 AS avg_sales, CAST(sum(s.volume) AS DOUBLE) / 12.0 AS avg_volume
    FROM sales_spine s, t
    WHERE s.month BETWEEN CAST(t.T - INTERVAL 11 MONTH AS DATE) AND t.T
    GROUP BY s.account_id, s.category, s.species
),
mix AS (
    SELECT *, avg_sales / NULLIF(total_sales, 0) AS share_sales, avg_volume / NULLIF(total_volume, 0) AS share_volume
    FROM (SELECT *, CAST(sum(sales_sum) OVER (PARTITION BY account_id) AS DOUBLE) / 12.0 AS total_sales,
                    CAST(sum(volume_sum) OVER (PARTITION BY account_id) AS DOUBLE) / 12.0 AS total_volume
          FROM trail)
),
top AS (
    SELECT account_id, category, species, avg_sales FROM (
        SELECT *, row_number() OVER (PARTITION BY account_id
            ORDER BY avg_sales DESC NULLS LAST, category ASC NULLS LAST, species ASC NULLS LAST) AS rn FROM trail)
    WHERE rn = 1
),
peer AS (
    SELECT *, peer_avg / NULLIF(sum(peer_avg) OVER (PARTITION BY tier_group, sales_size), 0) AS peer_share
    FROM (SELECT l.tier_group, l.sales_size, tr.category, tr.species,
                 CAST(sum(tr.sales_sum) AS DOUBLE) / 12.0 / count(tr.sales_sum) AS peer_avg
          FROM trail tr JOIN ladder l USING (account_id)
          GROUP BY l.tier_group, l.sales_size, tr.category, tr.species)
),
status_t AS (
    SELECT s.account_id, s.category, s.species, max(s.status) AS status
    FROM sales_spine s, t WHERE s.month = t.T GROUP BY s.account_id, s.category, s.species
),
counted AS (
    SELECT account_id, category, species, month, status, count(*) AS n
    FROM sales_spine GROUP BY account_id, category, species, month, status
),
lapse AS (
    SELECT account_id, category, species, min(month) AS lapse_start FROM (
        SELECT *, lead(status) OVER (PARTITION BY account_id, category, species ORDER BY month, status) AS nxt
        FROM counted)
    WHERE status IN ('Lost', 'Long term lost') AND (n > 1 OR coalesce(nxt IN ('Lost', 'Long term lost'), false))
    GROUP BY account_id, category, species
),
baseline AS (
    SELECT s.account_id, s.category, s.species,
           CAST(sum(s.sales) AS DOUBLE) / 12.0 AS lost_sales, CAST(sum(s.volume) AS DOUBLE) / 12.0 AS lost_volume
    FROM sales_spine s JOIN lapse l
      ON s.account_id = l.account_id AND s.category = l.category AND s.species IS NOT DISTINCT FROM l.species
    WHERE s.month BETWEEN CAST(l.lapse_start - INTERVAL 15 MONTH AS DATE) AND CAST(l.lapse_start - INTERVAL 5 MONTH AS DATE)
    GROUP BY s.account_id, s.category, s.species
),
prior AS (
    SELECT s.account_id, s.category, s.species,
           CAST(sum(s.sales) AS DOUBLE) / NULLIF(CAST(count(s.sales) AS DOUBLE), 0) AS ly_sales,
           CAST(sum(s.volume) AS DOUBLE) / NULLIF(CAST(count(s.volume) AS DOUBLE), 0) AS ly_volume
    FROM sales_spine s, t
    WHERE s.month BETWEEN CAST(t.T - INTERVAL 24 MONTH AS DATE) AND CAST(t.T - INTERVAL 13 MONTH AS DATE)
    GROUP BY s.account_id, s.category, s.species
),
feat AS (
    SELECT m.*, l.tier_group, l.sales_size, p.peer_avg, p.peer_share, st.status, b.lost_sales,
           coalesce(pr.ly_sales, 0.0) AS ly_sales, (tp.account_id IS NOT NULL) AS is_top
    FROM mix m JOIN ladder l USING (account_id)
    LEFT JOIN peer p ON p.tier_group = l.tier_group AND p.sales_size IS NOT DISTINCT FROM l.sales_size
        AND p.category = m.category AND p.species IS NOT DISTINCT FROM m.species
    LEFT JOIN status_t st ON st.account_id = m.account_id AND st.category = m.category
        AND st.species IS NOT DISTINCT FROM m.species
    LEFT JOIN baseline b ON b.account_id = m.account_id AND b.category = m.category
        AND b.species IS NOT DISTINCT FROM m.species
    LEFT JOIN prior pr ON pr.account_id = m.account_id AND pr.category = m.category
        AND pr.species IS NOT DISTINCT FROM m.species
    LEFT JOIN top tp ON tp.account_id = m.account_id AND tp.category = m.category
        AND tp.species IS NOT DISTINCT FROM m.species
),
gapped AS (
    SELECT *, total_sales + coalesce(max(gap) OVER (PARTITION BY account_id), 0.0) AS new_total,
           greatest(share_sales, peer_share) AS max_share
    FROM (SELECT *, CASE WHEN is_top THEN greatest(peer_avg - avg_sales, 0.0) END AS gap FROM feat)
),
expected AS (
    SELECT *,
        CASE WHEN status IN ('Lost', 'Long term lost') AND lost_sales IS NOT NULL THEN lost_sales
             WHEN status = 'Never happened' AND peer_share < 0.2 THEN 0.0
             WHEN is_top AND avg_sales >= peer_avg THEN avg_sales
             ELSE max_share * new_total END AS expected_sales
    FROM gapped
),
opp AS (
    SELECT *, floor(CASE WHEN status IN ('Lost', 'Long term lost') AND lost_sales IS NOT NULL THEN lost_sales
                         ELSE expected_sales - avg_sales END * 1000000.0 + 0.5) / 1000000.0 AS opportunity,
           CAST(NULL AS DOUBLE) AS opportunity_volume
    FROM expected
)
