SELECT hit_no, _id, startDato, slutDato FROM filing_rows WHERE 2023 IN (year(starts), year(ends))
