SELECT cvrNummer, enhedsNummer, a.type, a.vapitype, a.sekvensnr,
       unnest(if(len(a.vaerdier) > 0, [x.vaerdi FOR x IN a.vaerdier], [NULL])) AS vaerdi,
       a.periode.gyldigFra, a.periode.gyldigTil, a.sidstOpdateret
FROM (SELECT cvrNummer, enhedsNummer, unnest(v.attributter) AS a FROM hits)
