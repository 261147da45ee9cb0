"""Parse raw string fields into typed values. Malformed input never raises an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    left,
    length,
    lit,
    lpad,
    nullif,
    regexp_extract,
    substring_index,
    when,
)

from wardline.schema import CODE_LENGTH, NOT_RATED

# Tokens that represent a missing value in source files.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Sentinel value for counts that are suppressed for privacy.
SUPPRESSED = -999999

_MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
# Casting to double also accepts ``0x1p3`` and ``7d``. This character class excludes those forms.
_DECIMAL_PATTERN = r"[0123456789.eE+-]+"
_POINT_PATTERN = rf"\APOINT \({_DECIMAL_PATTERN} {_DECIMAL_PATTERN}\)\z"
_WHITESPACE_PATTERN = r"\p{IsWhite_Space}*+"


def is_present(col_name: str) -> Column:
    """Check that a string column holds something other than a missing-value token."""
    return expr(f"`{col_name}` NOT IN ({_MISSING_TOKENS_SQL})")


def null_if_missing(col_name: str) -> Column:
    """Replace missing-value tokens in a string column with null."""
    return when(is_present(col_name), col(col_name))


def is_finite(number: Column) -> Column:
    """Check that a double is neither infinite nor NaN."""
    return F.abs(number) < math.inf


def parse_number(col_name: str) -> Column:
    """Parse a string column as a double: null if missing, non-finite if malformed."""
    text = col(col_name)
    is_decimal = text.rlike(rf"\A *{_DECIMAL_PATTERN} *\z")
    # Avoid a single CASE: Spark would push downstream predicates into its branches and
    # re-evaluate the regex for each one.
    return coalesce(
        when(is_decimal, text.try_cast("double")), when(is_present(col_name), math.nan)
    )


def clean_measure(number: Column) -> Column:
    """Replace non-finite and suppressed values with null. Other negative values are kept."""
    return when(is_finite(number) & (number != SUPPRESSED), number)


def parse_date(text: Column) -> Column:
    """Parse a YYYY-MM-DD date, allowing single-digit months and days; null if invalid."""
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d?-\d\d?\z"), text.try_cast("date"))


def parse_date_from_path(path: Column) -> Column:
    """Return the 15th of the month given by a path ending in ``-YYYY-MM.csv``."""
    month = regexp_extract(path, r"-(\d{4}-\d\d)\.csv\z", 1)
    return parse_date(concat(month, lit("-15")))


def snapshot_date(date_arg: Column, path: Column) -> Column:
    """Parse a quality file's date from ``date_arg``, or from its path if ``date_arg`` is null."""
    return when(date_arg.isNull(), parse_date_from_path(path)).otherwise(
        parse_date(date_arg)
    )


def pad_code(code: Column) -> Column:
    """Restore the leading zeros of a ZIP or county code. Overlong codes are not truncated."""
    too_short = length(code).between(1, CODE_LENGTH - 1)
    return when(too_short, lpad(code, CODE_LENGTH, "0")).otherwise(code)


def parse_fips(text: Column) -> Column:
    """Parse a county FIPS code that may have been exported as a float, such as ``1069.0``."""
    digits = when(text.endswith(".0"), left(text, length(text) - 2)).otherwise(text)
    return pad_code(digits)


def parse_point(text: Column) -> tuple[Column, Column]:
    """Parse a WKT ``POINT (x y)`` into ``x`` and ``y``; both are null for any other input."""
    point_body = text.substr(lit(len("POINT (") + 1), length(text) - len("POINT ()"))
    coordinates = when(text.rlike(_POINT_PATTERN), point_body)
    x, y = (
        substring_index(coordinates, " ", index).try_cast("double") for index in (1, -1)
    )
    is_valid = is_finite(x) & is_finite(y)
    return when(is_valid, x), when(is_valid, y)


def parse_rating(text: Column) -> Column:
    """Parse a ``1`` to ``5`` rating, ignoring surrounding whitespace; otherwise ``NOT_RATED``."""
    stars = regexp_extract(
        text, rf"\A{_WHITESPACE_PATTERN}([1-5]){_WHITESPACE_PATTERN}\z", 1
    )
    return coalesce(nullif(stars, lit("")), lit(NOT_RATED))


def rating_to_int(rating: Column) -> Column:
    """Cast a stored rating to an integer; null if the hospital is not rated."""
    return when(rating.rlike(r"\A[1-5]\z"), rating.try_cast("int"))


def parse_yes_no(text: Column) -> Column:
    """Parse case-insensitive ``yes``/``no`` as a boolean; ``Y``, ``1`` and ``true`` yield null."""
    return when(
        text.rlike(rf"\A{_WHITESPACE_PATTERN}(?i:yes){_WHITESPACE_PATTERN}\z"), True
    ).when(text.rlike(rf"\A{_WHITESPACE_PATTERN}(?i:no){_WHITESPACE_PATTERN}\z"), False)
