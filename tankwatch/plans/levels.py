"""The per-tank warning-level table and its report."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tankwatch.operators.ordering import natural_order
from tankwatch.operators.snapshot import project_tanks
from tankwatch.operators.thresholds import exempt_manifold_members, lookup_thresholds, nest_warning_levels
from tankwatch.schemas import TANK_KEY, WARNING_LEVEL_FIELDS


def build_warning_levels(
    snapshot: DataFrame,
    thresholds: DataFrame,
    exemptions: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """One threshold row per tank of the snapshot: store, key, normalised names, level.

    Tied latest readings collapse to one row per key. The manifold exemption
    is optional, as the stored file was built without it.
    """
    tanks = project_tanks(snapshot).dropDuplicates(TANK_KEY)
    levels = lookup_thresholds(tanks, thresholds)
    if exemptions:
        levels = exempt_manifold_members(levels, exemptions)
    return levels.select(*[n for n, _ in WARNING_LEVEL_FIELDS])


def warning_level_report(levels: DataFrame) -> DataFrame:
    """The stored levels grouped by store, with labels and edit ids, in natural store order."""
    return nest_warning_levels(levels, with_labels=True).orderBy(*natural_order("store_name"))
