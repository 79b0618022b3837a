"""Convert MongoDB Extended JSON ObjectIds and dates to plain JSON strings."""

import re
import sys
from contextlib import suppress
from datetime import UTC, datetime, timedelta

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.json_text import edited_json
from tallyhouse.functions.json_values import ISO_TIMESTAMP_PATTERN

# Pickle the helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EPOCH = datetime(1970, 1, 1)
_ISO_TIMESTAMP_RE = re.compile(ISO_TIMESTAMP_PATTERN.replace(r"\z", r"\Z"), re.ASCII)
_WRAPPER_KEY_PATTERN = r'"(?:\$|\\u0024)'


def unwrap_native_values(col_name: str) -> Column:
    """Recursively replace ``{"$oid": ...}`` with the id and ``{"$date": ...}`` with its UTC timestamp.

    Dates may be epoch milliseconds (optionally as ``{"$numberLong": ...}``) or ISO 8601 strings. They are
    formatted as ``YYYY-MM-DD HH:MM:SS``, plus microseconds if nonzero. Invalid wrappers are left as is.
    Only values that may contain a wrapper are sent to Python; the rest are not reserialized.
    """
    may_have_wrapper = F.col(col_name).rlike(_WRAPPER_KEY_PATTERN)
    return F.when(
        may_have_wrapper,
        edited_json(F.when(may_have_wrapper, F.col(col_name)), _unwrap_extended_json),
    ).otherwise(F.col(col_name))


def _unwrap_extended_json(value):
    if isinstance(value, list):
        return [_unwrap_extended_json(item) for item in value]
    if not isinstance(value, dict):
        return value
    if len(value) == 1 and isinstance(value.get("$oid"), str):
        return value["$oid"]
    if len(value) == 1 and (timestamp := _parse_datetime(value.get("$date"))):
        return timestamp.isoformat(" ")
    return {key: _unwrap_extended_json(item) for key, item in value.items()}


def _parse_datetime(raw_date) -> datetime | None:
    with suppress(ValueError, OverflowError):
        match raw_date:
            case int() if not isinstance(raw_date, bool):
                return _EPOCH + timedelta(milliseconds=raw_date)
            case {"$numberLong": str(millis), **rest} if not rest and re.fullmatch(
                "[+-]?[0-9]+", millis
            ):
                return _parse_datetime(int(millis))
            case str() if _ISO_TIMESTAMP_RE.match(raw_date):
                parsed = datetime.fromisoformat(raw_date)
                return (
                    parsed.astimezone(UTC).replace(tzinfo=None)
                    if parsed.tzinfo
                    else parsed
                )
    return None
