SELECT cvrNummer, update_no, updated_at, name, status, count(*) OVER (PARTITION BY cvrNummer) AS update_count
FROM updates WHERE cvrNummer IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY cvrNummer ORDER BY updated_at DESC NULLS LAST, update_no DESC)
