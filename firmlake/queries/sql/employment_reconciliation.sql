WITH quarters AS (
    SELECT cvrNummer, year, part AS quarter, staff AS quarter_staff FROM employment
    WHERE grain = 'quarter' AND part BETWEEN 1 AND 4 AND staff IS NOT NULL AND year IS NOT NULL
), months AS (
    SELECT cvrNummer, year, ceil(part / 3)::INT AS quarter, list(staff) AS counts FROM employment
    WHERE grain = 'month' AND part BETWEEN 1 AND 12 AND staff IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL
)
SELECT cvrNummer, year, quarter, quarter_staff, coalesce(len(counts), 0)::INT AS month_count,
       list_avg(counts) AS month_mean,
       CASE WHEN quarter_staff IS NULL OR month_count < 3 THEN 'incomplete'
            WHEN quarter_staff BETWEEN list_min(counts) AND list_max(counts) THEN 'agrees' ELSE 'differs' END AS verdict
FROM quarters FULL JOIN months USING (cvrNummer, year, quarter)
