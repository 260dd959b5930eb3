WITH
-- include: segment_chain
,
-- include: opportunity_chain
SELECT tr.account_id, tr.category, tr.species,
       CASE WHEN coalesce(p.ly_sales, 0) > 0 THEN (tr.avg_sales - p.ly_sales) / p.ly_sales ELSE 0.0 END AS sales_trend,
       CASE WHEN coalesce(p.ly_volume, 0) > 0 THEN (tr.avg_volume - p.ly_volume) / p.ly_volume ELSE 0.0 END AS volume_trend
FROM trail tr LEFT JOIN prior p ON p.account_id = tr.account_id AND p.category = tr.category
    AND p.species IS NOT DISTINCT FROM tr.species
