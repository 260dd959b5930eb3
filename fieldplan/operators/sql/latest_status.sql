WITH last AS (
    SELECT account_id, category, species, max(month) AS latest_month FROM sales_spine GROUP BY account_id, category, species
)
SELECT l.account_id, l.category, l.species, l.latest_month, max(s.status) AS status, max(s.account_status) AS account_status
FROM last l JOIN sales_spine s ON s.account_id = l.account_id AND s.category = l.category
    AND s.species IS NOT DISTINCT FROM l.species AND s.month = l.latest_month
GROUP BY l.account_id, l.category, l.species, l.latest_month
