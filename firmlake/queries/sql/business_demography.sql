SELECT year, division, count(*) FILTER (day = born) AS births, count(*) FILTER (day = closed) AS closures,
       count(*) FILTER (day = bankrupt_on) AS bankruptcies, count(*) FILTER (is_year_end AND alive) AS alive_at_end
FROM states JOIN milestones USING (cvrNummer)
WHERE year BETWEEN 2015 AND 2024
GROUP BY ALL
HAVING births + closures + bankruptcies + alive_at_end > 0
