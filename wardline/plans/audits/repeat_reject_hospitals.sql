-- The hospitals with at least two weeks whose last well-formed row fails a rule.
WITH last_words AS (
    SELECT * FROM (${checked_capacity}) WHERE well_formed
    QUALIFY row_number() OVER (
        PARTITION BY hospital_pk, collection_week ORDER BY load_id DESC, record_id DESC
    ) = 1
), counted AS (
    SELECT *, count(rule_name) OVER (PARTITION BY hospital_pk, rule_name) AS failures,
        list_position(['icu', 'adult', 'pediatric', 'covid'], rule_name) AS turn
    FROM last_words
)
SELECT hospital_pk, count(*) AS weeks_sent, count(rule_name) AS weeks_rejected,
    weeks_rejected / weeks_sent AS reject_share,
    first(rule_name ORDER BY failures DESC, turn) AS main_rule,
    max(collection_week) FILTER (rule_name IS NOT NULL) AS last_rejected_week
FROM counted
GROUP BY hospital_pk
HAVING weeks_rejected >= 2
