"""Play ratio cleaning for training sequences and repair for live feedback."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.functions.numbers import nan_to_null


def clean_ratio(ratio: Column) -> Column:
    """Clip to [0, 1]; NULL and NaN count as a full play (1.0).

    The missing value is replaced before clipping, because ``greatest(NULL, 0.0)`` is 0.0.
    """
    filled = F.coalesce(nan_to_null(ratio.cast("double")), F.lit(1.0))
    return F.least(F.greatest(filled, F.lit(0.0)), F.lit(1.0))


def repair_ratios(ratios: Column, track_ids: Column) -> Column:
    """Keep a ratio list aligned with its track ids, else one full play per track.

    A NULL, empty or misaligned list becomes ``1.0`` repeated once per track; a list of the
    right length is kept as it is, values above 1 included.
    """
    n = F.coalesce(F.size(track_ids), F.lit(0))
    full = F.array_repeat(F.lit(1.0), n)
    ok = ratios.isNotNull() & (F.size(ratios) > 0) & (F.size(ratios) == n)
    return F.when(ok, ratios).otherwise(full)
