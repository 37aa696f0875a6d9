SELECT join_kind, territory, count(view_time) AS matched_rows, count(*) - count(view_time) AS unmatched_rows
FROM (SELECT unnest(['inner', 'outer']) AS join_kind, * FROM follow_ups JOIN territories USING (state))
WHERE join_kind = 'outer' OR view_time IS NOT NULL
GROUP BY ALL
