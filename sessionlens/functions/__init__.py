"""Column-level building blocks: time arithmetic, log-line parsing, statistics."""

from sessionlens.functions.lines import (
    REASON_BAD_TIME,
    REASON_FIELD_COUNT,
    VALID_TIME_PATTERN,
    bad_reason,
    field,
    n_fields,
    parsed_time,
    split_fields,
    time_is_valid,
)
from sessionlens.functions.stats import STATS, exact_variance, statistic, summary
from sessionlens.functions.times import (
    MS_PER_DAY,
    MS_PER_HOUR,
    MS_PER_SECOND,
    bucket_floor,
    floor_div,
    millis,
    require_positive,
)

__all__ = [
    "MS_PER_DAY",
    "MS_PER_HOUR",
    "MS_PER_SECOND",
    "REASON_BAD_TIME",
    "REASON_FIELD_COUNT",
    "STATS",
    "VALID_TIME_PATTERN",
    "bad_reason",
    "bucket_floor",
    "exact_variance",
    "field",
    "floor_div",
    "millis",
    "n_fields",
    "parsed_time",
    "require_positive",
    "split_fields",
    "statistic",
    "summary",
    "time_is_valid",
]
