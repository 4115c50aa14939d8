WITH stays AS (
    SELECT * FROM spells WHERE history = 'beliggenhedsadresse' AND value IS NOT NULL
), housed AS (
    SELECT d.value, d.starts AS day, count(DISTINCT s.cvrNummer) AS companies
    FROM (SELECT DISTINCT value, starts FROM stays) d
    JOIN stays s ON s.value = d.value AND d.starts BETWEEN s.starts AND s.reach
    GROUP BY ALL
)
SELECT value AS adresseId, max(companies) AS peak_companies, first(day ORDER BY companies DESC, day) AS peak_day,
       (SELECT count(DISTINCT cvrNummer) FROM stays WHERE stays.value = housed.value) AS companies_ever
FROM housed GROUP BY value HAVING peak_companies >= 3
