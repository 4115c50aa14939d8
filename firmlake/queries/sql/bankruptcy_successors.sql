WITH present AS (
    SELECT DISTINCT cvrNummer, day, day = born AS is_birth, day = bankrupt_on AS is_bankruptcy,
           industry_code, participant
    FROM states JOIN milestones USING (cvrNummer) JOIN spells USING (cvrNummer)
    WHERE day IN (born, bankrupt_on) AND history = 'officer' AND day BETWEEN starts AND reach
)
SELECT a.cvrNummer AS old_company, b.cvrNummer AS new_company, (b.day - a.day)::INT AS days_between,
       count(*)::INT AS shared_officers, coalesce(a.industry_code = b.industry_code, false) AS same_industry
FROM present a JOIN present b USING (participant)
WHERE a.is_bankruptcy AND b.is_birth AND a.cvrNummer <> b.cvrNummer AND b.day - a.day BETWEEN 0 AND 365
GROUP BY ALL
