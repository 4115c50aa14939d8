WITH moves AS (
    SELECT cvrNummer, year(starts)::INT AS year, municipality AS to_municipality,
           lag(municipality) OVER (PARTITION BY cvrNummer ORDER BY starts, pos) AS from_municipality
    FROM spells WHERE municipality IS NOT NULL
)
SELECT year, from_municipality, to_municipality, count(*) AS moves, count(DISTINCT cvrNummer) AS companies,
       coalesce(sum(staff), 0)::BIGINT AS staff_moved
FROM moves LEFT JOIN yearly_staff USING (cvrNummer, year)
WHERE from_municipality <> to_municipality
GROUP BY ALL
