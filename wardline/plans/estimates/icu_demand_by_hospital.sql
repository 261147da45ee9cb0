-- Each hospital's least-squares line from COVID inpatients to occupied ICU beds.
WITH points AS (
    SELECT hospital_pk, confirmed_covid_hospitalized_avg AS x, icu_beds_occupied_avg AS y
    FROM weekly_logs WHERE x IS NOT NULL AND y IS NOT NULL
), fits AS (
    SELECT hospital_pk, count(*) AS weeks, covar_pop(x, y) / var_pop(x) AS b,
        avg(y) - b * avg(x) AS a, corr(x, y) ** 2 AS r2
    FROM points
    GROUP BY hospital_pk
    HAVING weeks >= 8 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
)
SELECT hospital_pk, weeks, if(abs(b) < 1e-9, 0, b) AS slope, if(abs(a) < 1e-9, 0, a) AS intercept,
    if(r2 < 1e-9, 0, r2) AS r_squared
FROM fits
