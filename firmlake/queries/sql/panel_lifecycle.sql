SELECT cvrNummer, enhedsNummer,
       i.periode.gyldigFra, i.periode.gyldigTil, i.sidstOpdateret
FROM (SELECT cvrNummer, enhedsNummer, unnest(v.livsforloeb) AS i FROM hits)
