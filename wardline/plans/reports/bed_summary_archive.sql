-- For every selectable week, the states' beds in it and in the four loaded weeks before.
WITH weeks AS (
    SELECT collection_week AS week, row_number() OVER (ORDER BY collection_week) AS turn
    FROM weekly_logs GROUP BY collection_week
)
SELECT selected.week AS selected_week, state, shown.week,
    (selected.turn - shown.turn)::INT AS weeks_back,
    sum(adult_beds_available_avg) AS adult_beds_available,
    sum(adult_beds_occupied_avg) AS adult_beds_used,
    sum(pediatric_beds_available_avg) AS pediatric_beds_available,
    sum(pediatric_beds_occupied_avg) AS pediatric_beds_used,
    sum(confirmed_covid_hospitalized_avg) AS covid_beds_used
FROM weeks selected
JOIN weeks shown ON selected.turn - shown.turn BETWEEN 0 AND 4
JOIN (${placed_facts}) ON collection_week = shown.week
GROUP BY ALL
