SELECT _id, hit_no, cvrNummer, copies, first_year, last_year, AARSRAPPORT_xml, AARSRAPPORT_html, AARSRAPPORT_tiff
FROM flat_filings
JOIN (SELECT max(hit_no) AS hit_no, count(*) AS copies, min(year) AS first_year, max(year) AS last_year
      FROM yearly_filings WHERE _id IS NOT NULL GROUP BY _id) USING (hit_no)
