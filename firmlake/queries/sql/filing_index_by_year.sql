SELECT year, hit_no, _id, cvrNummer, startDato, slutDato, AARSRAPPORT_xml, AARSRAPPORT_pdf FROM yearly_filings
