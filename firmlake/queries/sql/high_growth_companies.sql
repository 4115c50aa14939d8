SELECT b.cvrNummer, b.year AS end_year, a.staff AS start_staff, b.staff AS end_staff,
       cbrt(b.staff / a.staff) - 1 AS annual_growth,
       row_number() OVER (PARTITION BY b.year ORDER BY b.staff - a.staff DESC, b.cvrNummer) AS rank
FROM yearly_staff a JOIN yearly_staff b ON a.cvrNummer = b.cvrNummer AND a.year::BIGINT + 3 = b.year
WHERE a.staff >= 10 AND 1000 * b.staff::BIGINT > 1728 * a.staff::BIGINT
