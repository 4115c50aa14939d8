WITH filed AS (
    SELECT DISTINCT cvrNummer, year(ends)::INT AS year FROM filing_rows JOIN filing_documents USING (hit_no)
    WHERE document_type = 'AARSRAPPORT'
)
SELECT s.cvrNummer, s.year, s.legal_form,
       (SELECT max(f.year) FROM filed f WHERE f.cvrNummer = s.cvrNummer AND f.year < s.year) AS last_filed_year
FROM states s JOIN states opening ON opening.cvrNummer = s.cvrNummer AND opening.day = make_date(s.year, 1, 1)
WHERE s.is_year_end AND s.year BETWEEN 2015 AND 2024 AND s.alive AND opening.alive AND s.legal_form IN ('ApS', 'A/S')
  AND NOT EXISTS (FROM filed f WHERE f.cvrNummer = s.cvrNummer AND f.year = s.year)
