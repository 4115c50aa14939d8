WITH seats AS (
    SELECT *, count(*) OVER (PARTITION BY cvrNummer) AS officers
    FROM (SELECT DISTINCT cvrNummer, participant FROM spells
          WHERE history = 'officer' AND DATE '2024-12-31' BETWEEN starts AND reach)
)
SELECT a.cvrNummer AS company_a, b.cvrNummer AS company_b, count(*)::INT AS shared_officers,
       shared_officers / (a.officers + b.officers - shared_officers) AS overlap
FROM seats a JOIN seats b ON a.participant = b.participant AND a.cvrNummer < b.cvrNummer
GROUP BY a.cvrNummer, b.cvrNummer, a.officers, b.officers
