"""Row-level validation rules for weekly measures, and checks shared by both feeds."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnotnull, least, lit, struct, when

from wardline import schema
from wardline.functions.logic import all_of


class RowRule(NamedTuple):
    """A constraint that the ``value`` column must not exceed the ``limit`` column."""

    name: str
    reason: str
    value: str
    limit: str


# Rules in evaluation order, each with the reason recorded in the reject log.
ROW_RULES = (
    RowRule(
        "icu", "ICU occupied > available", schema.ICU_OCCUPIED, schema.ICU_AVAILABLE
    ),
    RowRule(
        "adult",
        "Adult beds occupied > available",
        schema.ADULT_OCCUPIED,
        schema.ADULT_AVAILABLE,
    ),
    RowRule(
        "pediatric",
        "Pediatric beds occupied > available",
        schema.PEDIATRIC_OCCUPIED,
        schema.PEDIATRIC_AVAILABLE,
    ),
    RowRule(
        "covid",
        "COVID ICU > COVID hospitalized",
        schema.COVID_ICU,
        schema.COVID_INPATIENTS,
    ),
)
RULE_NAMES = tuple(rule.name for rule in ROW_RULES)


def failed_rule_detail(get_detail: Callable[[RowRule], Column]) -> Column:
    """Return ``get_detail(rule)`` for the row's first failed rule. Equal values and nulls pass."""
    return coalesce(
        *[
            when(col(rule.value) > col(rule.limit), get_detail(rule))
            for rule in ROW_RULES
        ]
    )


def failed_rule() -> Column:
    """Return the name of the row's first failed rule, or null."""
    return failed_rule_detail(lambda rule: lit(rule.name))


def rule_violation() -> Column:
    """Return the first failed rule as a struct of its name, reason, value and limit, or null."""
    return failed_rule_detail(
        lambda rule: struct(
            lit(rule.name).alias("rule_name"),
            lit(rule.reason).alias("reason"),
            col(rule.value).alias("found_value"),
            col(rule.limit).alias("limit_value"),
        )
    )


def has_negative_measure() -> Column:
    """Check whether any measure is negative; null if all measures are null."""
    return least(*schema.MEASURES) < 0


def has_complete_location() -> Column:
    """Check that ZIP, state and city are all non-null, as required for a location record."""
    return all_of(isnotnull(col_name) for col_name in schema.LOCATION_COLUMNS)
