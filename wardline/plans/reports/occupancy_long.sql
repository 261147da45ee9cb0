-- Mean occupancy by rating in long form.
SELECT quality_rating, bed_type, avg_fraction_used
FROM (${beds_fraction_by_quality})
UNPIVOT INCLUDE NULLS (avg_fraction_used FOR bed_type IN (adult, pediatric, icu, total))
ORDER BY list_position(['adult', 'pediatric', 'icu', 'total'], bed_type), quality_rating
