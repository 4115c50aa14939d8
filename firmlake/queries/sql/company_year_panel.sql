SELECT cvrNummer, year, status, legal_form, industry_code, municipality_code, (year - year(born))::INT AS age,
       staff, full_time_equivalents,
       (SELECT arg_max(e.staff, e.year) FROM yearly_staff e
        WHERE e.cvrNummer = s.cvrNummer AND e.year <= s.year AND e.staff IS NOT NULL) AS staff_filled
FROM states s JOIN milestones USING (cvrNummer) LEFT JOIN yearly_staff USING (cvrNummer, year)
WHERE is_year_end AND alive AND year BETWEEN 2015 AND 2024
