WITH bodies AS (
    SELECT cvrNummer, enhedsNummer, r.deltager.enhedsNummer AS deltagerEnhedsNummer,
           r.deltager.enhedstype AS deltagerEnhedstype, r.deltager.forretningsnoegle AS deltagerForretningsnoegle,
           o.hovedtype AS organisationHovedtype, o.organisationsNavn[1].navn AS organisationNavn, o
    FROM (SELECT *, unnest(r.organisationer) AS o
          FROM (SELECT cvrNummer, enhedsNummer, unnest(v.deltagerRelation) AS r FROM hits))
)
SELECT * EXCLUDE (o, m, a), a.type AS attributType, a.vapitype AS attributVapitype, a.sekvensnr AS attributSekvensnr,
       a.vaerdier[1].vaerdi AS attributVaerdi, a.periode.gyldigFra, a.periode.gyldigTil, a.sidstOpdateret
FROM (SELECT *, unnest(m.attributter) AS a FROM (SELECT *, unnest(o.medlemsData) AS m FROM bodies))
UNION ALL BY NAME
SELECT * EXCLUDE (o), o.periode.gyldigFra, o.periode.gyldigTil, o.sidstOpdateret
FROM bodies WHERE coalesce(len(o.medlemsData), 0) = 0
