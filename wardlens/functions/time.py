"""Time parts of incidents and requests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.functions.text import strip_ws

DEFAULT_HOUR = 12

# A decimal number: optional sign, digits, optional fraction.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def incident_hour(time_text: Column | str) -> Column:
    """Hour of day from a free-form clock time.

    Colons and surrounding white space are removed; anything that is not then a
    decimal number gives 12. The number v is truncated toward zero, read as
    HHMM when v >= 100 (so 2130 is 21) and as an hour otherwise, then clamped
    to 0..23. Values below 100 are hours, so '0030' gives 23 after clamping.
    """
    raw = F.col(time_text) if isinstance(time_text, str) else time_text
    text = strip_ws(F.replace(raw, F.lit(":"), F.lit("")))
    number = F.regexp_extract(text, _DECIMAL, 0).try_cast("double")

    def hour(n: Column) -> Column:
        # Values beyond 0..9999 clamp to the same hour, so bound them before the integer cast.
        v = F.floor(F.least(F.greatest(n, F.lit(0.0)), F.lit(9999.0)))
        clamped = F.least(F.when(v >= 100, F.floor(v / 100)).otherwise(v), F.lit(23)).cast("int")
        return F.when(n.isNull(), F.lit(DEFAULT_HOUR)).otherwise(clamped)

    # The number is named by a lambda, so that the text is parsed once and not at each of its uses.
    return F.get(F.transform(F.array(number), hour), F.lit(0))


def weekday_monday0(ts: Column | str) -> Column:
    """Day of week with Monday 0 through Sunday 6."""
    return F.weekday(F.col(ts) if isinstance(ts, str) else ts).cast("int")


def clamp_hour(hour: Column) -> Column:
    return F.least(F.greatest(hour, F.lit(0)), F.lit(23)).cast("int")
