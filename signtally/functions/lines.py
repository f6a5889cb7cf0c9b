"""Expressions for parsing tab-separated registration lines: user id, app code, sign-up time.

Every job runs these on every message, so they search the UTF-8 bytes in place instead of
splitting each line into an array, which takes more than twice as long.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from signtally.settings import APP_BY_CODE, OTHER_APP

TAB = "\t"
FIELDS = 3

# yyyy-MM-dd HH:mm:ss in ASCII digits, year 0001 or later.
_SIGNUP_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)

# Matches one line and its terminator; a byte-order mark is skipped only at the start of the text.
_LINE_PATTERN = r"(?:\A\uFEFF)?+(?!\z)([^\r\n]*+)(?:\r\n|\n|\r)?"


def _trim_trailing_tabs(line: Column) -> Column:
    return F.when(line.endswith(TAB), F.rtrim(line, F.lit(TAB))).otherwise(line)


def _count_separators(line: Column) -> Column:
    return F.octet_length(_trim_trailing_tabs(line)) - F.octet_length(
        F.replace(line, F.lit(TAB))
    )


def _match_app_label(has_code: Callable[[str], Column]) -> Column:
    label_cases = (F.when(has_code(code), name) for code, name in APP_BY_CODE.items())
    return F.coalesce(*label_cases, F.lit(OTHER_APP))


def _get_field(line: Column, field_number: int) -> Column:
    return F.substring_index(F.substring_index(line, TAB, field_number), TAB, -1)


def field_count(line: Column) -> Column:
    """Count the fields in the line. Leading and inner empty fields count; trailing ones do not."""
    return F.when(_trim_trailing_tabs(line) == "", 0).otherwise(
        _count_separators(line) + 1
    )


def is_registration(line: Column) -> Column:
    """Check whether the line has exactly three fields. A null line gives false, not null."""
    return line.isNotNull() & (_count_separators(line) == FIELDS - 1)


def user_id(line: Column) -> Column:
    """Extract the raw user id (first field) from a registration."""
    return F.substring_index(line, TAB, 1)


def app_id(line: Column) -> Column:
    """Extract the raw app code (second field) from a registration."""
    return _get_field(line, 2)


def parse_signup_time(line: Column) -> Column:
    """Parse the third field as a timestamp; null if it is invalid or not in the expected format."""
    raw_time = _get_field(line, 3)
    return F.when(
        raw_time.rlike(_SIGNUP_TIME_PATTERN), raw_time.try_cast("timestamp_ntz")
    )


def get_app_label(code: Column) -> Column:
    """Map an app code to its label. Matching is exact, so ``01`` does not match ``1``."""
    return _match_app_label(lambda known_code: code == known_code)


def app_name(line: Column) -> Column:
    """Return a registration's app label. Its app code is the only field between two tabs."""
    return _match_app_label(
        lambda code: _trim_trailing_tabs(line).contains(f"{TAB}{code}{TAB}")
    )


def split_lines(text: Column) -> Column:
    """Split file contents on LF, CRLF or CR. A trailing terminator does not add an empty line."""
    return F.regexp_extract_all(text, F.lit(_LINE_PATTERN), 1)
