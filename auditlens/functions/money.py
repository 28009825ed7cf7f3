"""Estimated postage saved by searches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from auditlens.settings import DEFAULT_SETTINGS, ReportSettings


def cost_saving(searches: Column | str, settings: ReportSettings = DEFAULT_SETTINGS) -> Column:
    """Pounds saved: searches x (share x postage), to the nearest pound, halves up.

    Computed in double precision; ``floor(x + 0.5)`` rounds halves up, unlike
    ``bround`` which rounds them to even.
    """
    searches = F.col(searches) if isinstance(searches, str) else searches
    factor = F.lit(settings.saving_per_search).cast("double")
    return F.floor(searches.cast("double") * factor + F.lit(0.5)).cast("long")
