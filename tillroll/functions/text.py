"""String functions: country standardization with Python-style title casing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading/trailing white space as Python's str.strip() sees it: Unicode White_Space plus
# the information separators U+001C..U+001F.
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"

# A "cased" character is upper, lower or title case (including Other_Uppercase/Lowercase).
_CASED = r"\p{IsUppercase}\p{IsLowercase}\p{IsTitlecase}"
_RUNS = rf"[{_CASED}]+|[^{_CASED}]+"

# Text that is already title-cased ASCII words separated by single spaces is left alone,
# which skips the array work for the common spellings.
_ALREADY_TITLED = r"^[A-Z][a-z]*( [A-Z][a-z]*)*$"


def strip_unicode_space(col: Column) -> Column:
    return F.regexp_replace(col, _EDGE_SPACE, "")


def python_title(col: Column) -> Column:
    """Title-case like Python's ``str.title``: each maximal run of cased letters starts
    upper case and continues lower case; any other character ends the run.

    Spark's ``initcap`` only starts words after spaces ('guinea-bissau' stays
    'Guinea-bissau'), so the text is split into cased and uncased runs and each run is
    capitalized on its own.
    """
    runs = F.regexp_extract_all(col, F.lit(f"({_RUNS})"), 1)
    return F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")


def standardize_country(col: Column, null_as: str | None = "Nan") -> Column:
    """Strip edge white space and title-case; a missing value becomes ``null_as``
    (the text 'Nan' by default, as a float NaN prints under title casing)."""
    stripped = strip_unicode_space(col)
    titled = F.when(stripped.rlike(_ALREADY_TITLED), stripped).otherwise(python_title(stripped))
    if null_as is None:
        return titled
    return F.coalesce(titled, F.lit(null_as))


def country_changed(raw: Column, standardized: Column) -> Column:
    """True when standardization changed the text; a missing raw value counts as changed."""
    return raw.isNull() | (raw != standardized)
