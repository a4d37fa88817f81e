"""Display engagement counts ('87', '3,401', '1.2K', '2.3M') as numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN = r"^[0-9]+(,[0-9]{3})*\z"
_SCALED = r"^([0-9]{1,15}(\.[0-9]{1,18})?)([KkMm])\z"


def display_count(text: Column | str) -> Column:
    """'' gives 0, grouped digits their value, K and M suffixes scale by 1e3 and
    1e6 rounded half up; anything else gives null."""
    c = F.col(text) if isinstance(text, str) else text
    number = F.regexp_extract(c, _SCALED, 1).try_cast("decimal(33,18)")
    suffix = F.lower(F.regexp_extract(c, _SCALED, 3))
    scale = F.when(suffix == "k", F.lit(1000)).otherwise(F.lit(1000000)).cast("decimal(7,0)")
    return (F.when(c == "", F.lit(0).cast("bigint"))
            .when(c.rlike(_PLAIN), F.regexp_replace(c, ",", "").try_cast("bigint"))
            .when(c.rlike(_SCALED), F.round(number * scale, 0).try_cast("bigint")))
