SELECT hit_no, year(ends)::INT AS report_year FROM filing_rows
