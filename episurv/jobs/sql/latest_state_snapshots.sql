SELECT feed, max_by(file_name, snapshot_date) FILTER (fresh) AS file_name,
       max(snapshot_date) FILTER (fresh) AS snapshot_date, if(bool_or(fresh), 'ok', 'stale') AS status
FROM (SELECT *, snapshot_date BETWEEN DATE '2024-01-12' AND DATE '2024-01-21' AS fresh FROM stamped_files)
GROUP BY feed
