SELECT hit_no, AARSRAPPORT_xml AS url FROM flat_filings WHERE year(ends) = 2023 AND url IS NOT NULL
