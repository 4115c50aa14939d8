SELECT cvrNummer, name, status, legal_form, industry_code, street, postal_code, municipality_code, officer_count
FROM states WHERE day = DATE '2020-06-30' AND alive
