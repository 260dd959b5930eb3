WITH
-- include: segment_chain
,
-- include: opportunity_chain
, terr AS (SELECT DISTINCT account_id, territory FROM action_summary)
SELECT tr.territory, st.status, count(*) AS lines, count(DISTINCT st.account_id) AS accounts,
       sum(coalesce(b.lost_sales, 0.0)) AS lost_sales
FROM status_t st
LEFT JOIN baseline b ON b.account_id = st.account_id AND b.category = st.category AND b.species IS NOT DISTINCT FROM st.species
LEFT JOIN terr tr ON tr.account_id = st.account_id
WHERE st.status IN ('Lost', 'Long term lost')
GROUP BY tr.territory, st.status
