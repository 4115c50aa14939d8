WITH runs AS (
    SELECT * FROM spells WHERE history = 'virksomhedsstatus' AND value IS NOT NULL
    QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY cvrNummer ORDER BY starts, pos)
), moves AS (
    SELECT cvrNummer, lag(value) OVER in_time AS from_status, value AS to_status,
           starts - lag(starts) OVER in_time AS days
    FROM runs WINDOW in_time AS (PARTITION BY cvrNummer ORDER BY starts, pos)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT cvrNummer) AS companies,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share, avg(days) AS mean_days
FROM moves WHERE from_status IS NOT NULL GROUP BY from_status, to_status
