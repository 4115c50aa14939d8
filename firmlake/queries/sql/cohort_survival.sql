WITH exits AS (
    SELECT year(born)::INT AS cohort, coalesce(closed <= DATE '2024-12-31', false) AS has_closed,
           (if(has_closed, closed, DATE '2024-12-31') - born) // 365 AS final_age
    FROM milestones WHERE born <= DATE '2024-12-31'
), life_table AS (
    SELECT cohort, age::INT AS age, count(*) AS at_risk, count(*) FILTER (age = final_age AND has_closed) AS closures,
           count(*) FILTER (age = final_age AND NOT has_closed) AS censored
    FROM (SELECT *, unnest(range(final_age + 1)) AS age FROM exits)
    GROUP BY 1, 2
)
SELECT *, product(1 - closures / at_risk) OVER (PARTITION BY cohort ORDER BY age) AS survival FROM life_table
