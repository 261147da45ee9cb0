-- Pooled occupancy and mean COVID load over each fact's trailing 28 days.
SELECT f.hospital_pk, f.collection_week, count(*) AS weeks_in_span,
    sum(s.adult_beds_occupied_avg) FILTER (s.adult_beds_available_avg IS NOT NULL) / nullif(
        sum(s.adult_beds_available_avg) FILTER (s.adult_beds_occupied_avg IS NOT NULL), 0
    ) AS adult_occupancy,
    sum(s.icu_beds_occupied_avg) FILTER (s.icu_beds_available_avg IS NOT NULL) / nullif(
        sum(s.icu_beds_available_avg) FILTER (s.icu_beds_occupied_avg IS NOT NULL), 0
    ) AS icu_occupancy,
    avg(s.confirmed_covid_hospitalized_avg) AS covid_mean
FROM weekly_logs f
JOIN weekly_logs s
    ON s.hospital_pk = f.hospital_pk AND f.collection_week - s.collection_week BETWEEN 0 AND 27
GROUP BY f.hospital_pk, f.collection_week
