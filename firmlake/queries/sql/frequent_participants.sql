SELECT r.deltager.enhedsNummer AS participant, count(DISTINCT cvrNummer) AS companies
FROM (SELECT cvrNummer, unnest(v.deltagerRelation) AS r FROM companies)
WHERE participant IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT cvrNummer) >= 0.004 * (SELECT count(DISTINCT cvrNummer) FROM hits)
