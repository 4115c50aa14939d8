SELECT hit_no, document_key, document_type, format, last(url ORDER BY pos) AS url, count(*)::INT AS listed
FROM filing_documents WHERE document_key IS NOT NULL GROUP BY ALL
