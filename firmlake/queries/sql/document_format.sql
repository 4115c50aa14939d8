SELECT hit_no, pos AS document_pos, coalesce(format, 'unknown') AS format FROM filing_documents
