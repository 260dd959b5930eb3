SELECT account_id, territory,
       CAST(coalesce(date_diff('day', last_visit, DATE '2026-11-04'), 365) AS INTEGER) AS days_since_visit,
       CAST(coalesce(date_diff('day', last_education, DATE '2026-11-04'), 365) AS INTEGER) AS days_since_education,
       CAST(coalesce(date_diff('day', last_sample, DATE '2026-11-04'), 365) AS INTEGER) AS days_since_sample,
       coalesce(date_diff('day', last_education, DATE '2026-11-04'), 365) / 30.0 AS months_since_education,
       coalesce(date_diff('day', last_sample, DATE '2026-11-04'), 365) / 30.0 AS months_since_sample
FROM action_summary
