"""Event-time text parsing and document keys.

Time text must match its pattern exactly: one- or two-digit day, month and
hour, a two-digit minute, a four-digit year, nothing before or after. Spark's
parser alone is looser (it accepts ``003`` for a day), so a shape check comes
first and ``try_to_timestamp`` then rejects impossible dates such as 31/2
without failing the job.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The pattern the scorer uses, day first.
DAY_FIRST = "d/M/yyyy H:mm"
# The pattern the producers actually write, month first.
MONTH_FIRST = "M/d/yyyy H:mm"
# Document ids of the serving index: ISO-8601 in UTC with milliseconds.
DOCUMENT_KEY_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

_FIELD_SHAPES = {
    "yyyy": r"[0-9]{4}",
    "MM": r"[0-9]{2}",
    "dd": r"[0-9]{2}",
    "HH": r"[0-9]{2}",
    "mm": r"[0-9]{2}",
    "ss": r"[0-9]{2}",
    "M": r"[0-9]{1,2}",
    "d": r"[0-9]{1,2}",
    "H": r"[0-9]{1,2}",
}
_FIELD = re.compile("|".join(sorted(_FIELD_SHAPES, key=len, reverse=True)))


def pattern_shape(pattern: str) -> str:
    """Anchored regular expression for text of the given datetime pattern."""
    out, pos = [], 0
    for m in _FIELD.finditer(pattern):
        out.append(re.escape(pattern[pos:m.start()]))
        out.append(_FIELD_SHAPES[m.group(0)])
        pos = m.end()
    out.append(re.escape(pattern[pos:]))
    return "^" + "".join(out) + "$"


def parse_event_time(text: Column, pattern: str = DAY_FIRST) -> Column:
    """Parse time text as a UTC timestamp; null when it does not fit.

    Spaces (not tabs) are trimmed at both ends. The session time zone must be
    UTC (see ``sources.session.use_utc``).
    """
    t = F.trim(text)
    return F.when(t.rlike(pattern_shape(pattern)), F.try_to_timestamp(t, F.lit(pattern)))


def format_event_time(ts: Column, pattern: str = DAY_FIRST) -> Column:
    """Write a timestamp back as time text in the given pattern."""
    return F.date_format(ts, pattern)


def document_key(ts: Column) -> Column:
    """The serving index's document id for an event minute."""
    return F.date_format(ts, DOCUMENT_KEY_FORMAT)
