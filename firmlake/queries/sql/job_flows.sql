WITH sizes AS (
    SELECT cvrNummer, year, alive, if(alive, staff, 0)::BIGINT AS size
    FROM states LEFT JOIN yearly_staff USING (cvrNummer, year) WHERE is_year_end
)
SELECT b.year, CASE WHEN a.alive AND b.alive THEN 'continuing' WHEN b.alive THEN 'entry' ELSE 'exit' END AS kind,
       count(*) AS companies, sum(greatest(b.size - a.size, 0))::BIGINT AS jobs_created,
       sum(greatest(a.size - b.size, 0))::BIGINT AS jobs_destroyed, jobs_created - jobs_destroyed AS net_change
FROM sizes a JOIN sizes b ON a.cvrNummer = b.cvrNummer AND a.year + 1 = b.year
WHERE b.year BETWEEN 2016 AND 2024 AND (a.alive OR b.alive) AND a.size IS NOT NULL AND b.size IS NOT NULL
GROUP BY 1, 2
