SELECT hit_no, year(ends)::INT AS report_year, coalesce(slutDato <> '' AND ends IS NULL, false) AS refused
FROM filing_rows
