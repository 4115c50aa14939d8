SELECT year(ends)::INT AS report_year, AARSRAPPORT_xml AS url, min(hit_no) AS rank
FROM flat_filings WHERE ends IS NOT NULL AND url IS NOT NULL GROUP BY ALL
