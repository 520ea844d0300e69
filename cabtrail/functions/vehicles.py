"""Which vehicle a taxi id names."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def vehicle_id(taxi_id: str = "taxi_id") -> Column:
    """One id for all spellings of a taxi id: no byte-order marks, no outer blanks, ASCII capitals."""
    text = F.trim(F.replace(F.col(taxi_id), F.lit("\ufeff"), F.lit("")))
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)
