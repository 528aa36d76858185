"""The one date rule every feed's ``date`` text goes through."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layout after trimming: a four-digit year, optionally followed by a one- or
# two-digit month and then day, separated by '-'; a full date may be followed by a space
# or 'T' and any further text (a time of day, usually).
DATE_TEXT_PATTERN = r"(?s)^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?$"
_SURROUNDING_SPACE = r"^\s+|\s+$"


def parse_feed_date(column: Column | str) -> Column:
    """Parse feed date text into a DATE; anything unusable becomes NULL.

    ``2021-03-04``, ``2021-3-4`` and ``2021-03-04 00:00:00`` give that day; ``2021`` and
    ``2021-03`` give the first day of the year or month.  Impossible days (``2021-02-30``),
    other layouts (``05/01/2021``), empty text and NULL give NULL.  The pattern guard keeps
    Spark's more permissive cast (signed or five-digit years) out, and ``try_cast`` keeps a
    bad value from failing the job whatever the ANSI setting.  Values already typed as DATE
    pass through unchanged.
    """
    col = F.col(column) if isinstance(column, str) else column
    text = F.regexp_replace(col.cast("string"), _SURROUNDING_SPACE, "")
    return F.when(text.rlike(DATE_TEXT_PATTERN), text.try_cast("date"))
