"""String column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Report labels for missing values and for rolled-up columns in total rows.
UNKNOWN = "(unknown)"
ALL = "(all)"

_CASED_CHARS = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse consecutive Unicode whitespace into a single space and trim the result."""
    return F.trim(F.regexp_replace(text, f"[{WHITESPACE}]+", " "))


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null, empty or only spaces. Tabs and other whitespace do not count as blank."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def title_case(text: Column | str) -> Column:
    """Capitalise every run of cased letters, so that ``o'vel-ANN`` becomes ``O'Vel-Ann``."""
    tokens = F.regexp_extract_all(
        text, F.lit(f"[{_CASED_CHARS}]+|[^{_CASED_CHARS}]+"), 0
    )
    return F.array_join(F.transform(tokens, lambda token: F.initcap(token)), "")


def or_unknown(name: str) -> Column:
    """Replace nulls in the named column with the ``UNKNOWN`` label."""
    return F.coalesce(name, F.lit(UNKNOWN)).alias(name)


def concat_matching_names(
    conditions: Mapping[str, Column], separator: str = ","
) -> Column:
    """Concatenate the names whose condition is true, in order. Return an empty string if none match."""
    return F.concat_ws(
        separator, *(F.when(condition, name) for name, condition in conditions.items())
    )


def first_matching_name(conditions: Mapping[str, Column]) -> Column:
    """Return the first name whose condition is true, or null if none match."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
