"""Parsing dates stored as text.

Accepted shapes: ``YYYY-MM-DD``, ``YYYY-MM-DD HH:MM`` and ``a/b/YYYY``,
the last read month-first when ``a <= 12`` and day-first otherwise.
Anything else, or an impossible calendar date, is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DAY = r"^\d{4}-\d{2}-\d{2}$"
_ISO_MINUTE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$"
_SLASHED = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"


def parse_date_text(col: Column) -> Column:
    """TIMESTAMP_NTZ parsed from text by the accepted shapes, else NULL."""
    s = F.trim(col.cast("string"))
    a = F.regexp_extract(s, _SLASHED, 1).cast("int")
    b = F.regexp_extract(s, _SLASHED, 2).cast("int")
    y = F.regexp_extract(s, _SLASHED, 3)
    month = F.when(a <= 12, a).otherwise(b)
    day = F.when(a <= 12, b).otherwise(a)
    slashed = F.concat_ws("-", y, F.lpad(month.cast("string"), 2, "0"), F.lpad(day.cast("string"), 2, "0"))
    parsed = (F.when(F.length(s) > 16, F.lit(None))
              .when(s.rlike(_ISO_DAY), F.try_to_timestamp(s, F.lit("yyyy-MM-dd")))
              .when(s.rlike(_ISO_MINUTE), F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm")))
              .when(s.rlike(_SLASHED), F.try_to_timestamp(slashed, F.lit("yyyy-MM-dd"))))
    return parsed.cast("timestamp_ntz")
