SELECT *, row_number() OVER (PARTITION BY report_year ORDER BY first_hit_no) AS rank
FROM (SELECT year(ends)::INT AS report_year, AARSRAPPORT_xml AS url, count(*) AS hit_count, min(hit_no) AS first_hit_no
      FROM flat_filings WHERE ends IS NOT NULL AND url IS NOT NULL GROUP BY ALL)
