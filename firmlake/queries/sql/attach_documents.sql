SELECT url, year(ends)::INT AS report_year, min(hit_no) AS rank, sha256(content) AS sha256
FROM flat_filings JOIN report_files ON url = AARSRAPPORT_xml
WHERE ends IS NOT NULL AND http_status BETWEEN 200 AND 299 AND octet_length(content) > 0
GROUP BY ALL
