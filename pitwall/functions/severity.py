"""Extract and rank the severity of scanner findings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severities in ascending order. Any other severity is unranked and never blocks a release.
SEVERITIES = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
DEFAULT_THRESHOLD = "HIGH"


def threshold_rank(threshold: str) -> int:
    """Return the rank of a case-insensitive threshold. Unknown values fall back to the default."""
    name = threshold.upper()
    return SEVERITIES.index(name if name in SEVERITIES else DEFAULT_THRESHOLD)


def extract_severity(result: Column) -> Column:
    """Return a result's severity, falling back to its level, then ''. The value is upper-cased but not trimmed."""
    explicit_severity = F.nullif(result["properties"]["severity"], F.lit(""))
    return F.upper(F.coalesce(explicit_severity, result["level"], F.lit("")))


def rank_of(severity: Column) -> Column:
    """Return the index of `severity` in `SEVERITIES`, or null if it is not listed."""
    rank_map = F.map_from_arrays(
        F.lit(list(SEVERITIES)), F.lit(list(range(len(SEVERITIES))))
    )
    return F.try_element_at(rank_map, severity)


def severity_with_rank(rank: Column) -> Column:
    """Return the severity for a rank. Inverse of `rank_of`."""
    return F.get(F.lit(list(SEVERITIES)), rank)


def is_blocking(threshold: str = DEFAULT_THRESHOLD) -> Column:
    """Check whether severity_rank is at or above `threshold`. Null for unranked findings."""
    return F.col("severity_rank") >= threshold_rank(threshold)
