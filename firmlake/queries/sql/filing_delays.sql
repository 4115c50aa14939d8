WITH delays AS (
    SELECT year(ends)::INT AS report_year, coalesce(amended, false) AS amended, cvrNummer,
           (published_at::DATE - ends)::INT AS delay
    FROM filing_rows
    WHERE hit_no IN (SELECT max(hit_no) FROM filing_rows WHERE _id IS NOT NULL GROUP BY _id) AND delay IS NOT NULL
)
SELECT report_year, amended, count(*) AS filings, count(DISTINCT cvrNummer) AS filers, avg(delay) AS mean_days,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_days,
       list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_days
FROM delays GROUP BY report_year, amended
