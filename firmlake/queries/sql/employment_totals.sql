SELECT year, coalesce(division, 'all') AS division, coalesce(municipality, 'all') AS municipality,
       count(*) AS employers, sum(staff)::BIGINT AS staff,
       coalesce(sum(full_time_equivalents), 0) AS full_time_equivalents
FROM (SELECT *, coalesce(municipality_code::VARCHAR, 'unknown') AS municipality FROM states WHERE is_year_end) s
JOIN yearly_staff USING (cvrNummer, year)
WHERE staff IS NOT NULL
GROUP BY year, CUBE (s.division, s.municipality)
