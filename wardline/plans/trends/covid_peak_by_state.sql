-- Each state's COVID peak, against the nation's.
WITH loads AS (
    SELECT state, collection_week AS week, round(sum(confirmed_covid_hospitalized_avg), 6) AS cases,
        max(cases) OVER (PARTITION BY state) AS peak_load
    FROM (${placed_facts})
    WHERE confirmed_covid_hospitalized_avg IS NOT NULL
    GROUP BY collection_week, ROLLUP (state)
), peaks AS (
    SELECT state, min(week) FILTER (cases = peak_load) AS peak_week, peak_load,
        count(*) FILTER (cases >= peak_load / 2) AS weeks_above_half
    FROM loads GROUP BY state, peak_load
)
SELECT *, (peak_week - (SELECT peak_week FROM peaks WHERE state IS NULL))::INT AS days_after_nation
FROM peaks WHERE state IS NOT NULL
