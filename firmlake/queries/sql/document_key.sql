SELECT hit_no, pos AS document_pos, document_key FROM filing_documents
