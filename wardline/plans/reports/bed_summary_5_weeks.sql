-- The bed summary of the newest week.
SELECT * EXCLUDE (selected_week, weeks_back) FROM (${bed_summary_archive})
WHERE selected_week = (${newest_week})
ORDER BY state, weeks_back
