SELECT cvrNummer, enhedsNummer,
       i.kontaktoplysning, i.hemmelig, i.periode.gyldigFra, i.periode.gyldigTil, i.sidstOpdateret
FROM (SELECT cvrNummer, enhedsNummer, unnest(v.telefonNummer) AS i FROM hits)
