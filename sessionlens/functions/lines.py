"""Column expressions that split and type raw tab-separated log lines.

A log line is ``sid TAB time TAB words``: no header, no quoting (a double
quote is an ordinary character), an empty field means a missing value and
``time`` is milliseconds written as decimal digits. Lines are split at every
tab, so a tab inside the query text shows up as a fourth field.

A line is *good* when it has exactly three fields and a valid time: an
optional ``-`` followed by ASCII digits whose value fits a signed 64-bit
integer. Spaces, ``+``, decimals and empty values are not valid times.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-string match of a valid time: optional minus sign, then ASCII digits.
# \A and \z anchor the whole value, so a trailing line terminator never passes.
VALID_TIME_PATTERN = r"\A-?[0-9]+\z"

# A good line whose time has so few digits that it surely fits 64 bits.
USUAL_LINE_PATTERN = r"\A[^\t]*\t-?[0-9]{1,18}\t[^\t]*\z"

REASON_FIELD_COUNT = "field_count"
REASON_BAD_TIME = "bad_time"


def split_fields(line: Column) -> Column:
    """The line split at every tab, keeping empty fields: an array of strings."""
    return F.split(line, "\t", -1)


def n_fields(line: Column, *, fields: Column | None = None) -> Column:
    """Number of tab-separated fields: the number of tabs plus one."""
    return F.size(split_fields(line) if fields is None else fields).cast("int")


def field(line: Column, position: int, *, fields: Column | None = None) -> Column:
    """Field ``position`` (1-based) as text, verbatim; empty or absent is null.

    Pass ``fields`` (the result of ``split_fields``) to reuse one split.
    """
    arr = split_fields(line) if fields is None else fields
    return F.nullif(F.get(arr, position - 1), F.lit(""))


def time_is_valid(time_text: Column) -> Column:
    """True when the text is a valid 64-bit millisecond time."""
    return F.coalesce(
        time_text.rlike(VALID_TIME_PATTERN) & time_text.try_cast("long").isNotNull(),
        F.lit(False),
    )


def parsed_time(time_text: Column) -> Column:
    """The time as a long when valid, else null."""
    return F.when(time_is_valid(time_text), time_text.try_cast("long"))


def bad_reason(line: Column, *, fields: Column | None = None) -> Column:
    """Why a line cannot be loaded, or null for a good line.

    ``field_count`` when the line does not have exactly three fields,
    otherwise ``bad_time`` when its second field is not a valid time.
    """
    return (
        F.when(n_fields(line, fields=fields) != 3, F.lit(REASON_FIELD_COUNT))
        .when(~time_is_valid(field(line, 2, fields=fields)), F.lit(REASON_BAD_TIME))
    )


def is_good(line: Column, *, fields: Column | None = None) -> Column:
    """True for a good line, false for others; the same as ``bad_reason`` being null, but quicker.

    Nearly all lines match one pattern. Only the others are split to judge them.
    """
    usual = F.coalesce(line.rlike(USUAL_LINE_PATTERN), F.lit(False))
    return usual | bad_reason(line, fields=fields).isNull()
