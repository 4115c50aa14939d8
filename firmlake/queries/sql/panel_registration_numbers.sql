SELECT cvrNummer, enhedsNummer,
       i.regnummer, i.periode.gyldigFra, i.periode.gyldigTil, i.sidstOpdateret
FROM (SELECT cvrNummer, enhedsNummer, unnest(v.regNummer) AS i FROM hits)
