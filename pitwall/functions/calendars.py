"""Race calendar expressions. A calendar is one season of one series; its race URLs end in /series/season/round."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_calendar_url(url: Column) -> Column:
    """Return the part of a race URL before the last slash, or null if there is no slash."""
    last_segment = F.substring_index(url, "/", -1)
    return F.when(
        url.contains("/"), F.left(url, F.length(url) - F.length(last_segment) - 1)
    )
