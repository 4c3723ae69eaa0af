"""Bounded samples to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, id_column: str, most: int) -> DataFrame:
    """At most ``most`` rows, the same ones in every run: those whose ids hash low enough.

    Each task filters its own rows, so no more than the sample itself is sent anywhere.  The
    share aims a little under the bound, which cuts rows only where very many share an id.
    """
    share = max(most - 4 * most**0.5, most / 2) / max(rows.count(), 1)
    if share >= 1:
        return rows
    return rows.where(F.pmod(F.xxhash64(id_column), F.lit(1 << 40)) < int(share * (1 << 40))).limit(most)
