SELECT cvrNummer, enhedsNummer,
       i.status, i.periode.gyldigFra, i.periode.gyldigTil, i.sidstOpdateret
FROM (SELECT cvrNummer, enhedsNummer, unnest(v.virksomhedsstatus) AS i FROM hits)
