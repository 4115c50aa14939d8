SELECT cvrNummer, updated_at AS changed_at, lag(status) OVER (PARTITION BY cvrNummer ORDER BY updated_at) AS old_status,
       status AS new_status
FROM (SELECT cvrNummer, updated_at, arg_max(status, update_no) AS status FROM updates
      WHERE cvrNummer IS NOT NULL AND updated_at IS NOT NULL AND status IS NOT NULL GROUP BY ALL)
QUALIFY old_status <> new_status
