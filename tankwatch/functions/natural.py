"""Natural ordering of names: digit runs compare as numbers, so 3 precedes 10."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def natural_sort_key(col: Column | str) -> Column:
    """A sortable key that orders names naturally.

    The name is split into maximal runs of ASCII digits and runs of other
    characters. Each run becomes a struct ``(kind, digits, value, width, text)``:
    digit runs (kind 0) sort before other runs (kind 1); digit runs compare by
    numeric value (count of significant digits, then the digits), then the
    shorter run first; other runs compare by code point. Arrays compare run by
    run, so a name that is a prefix of another sorts first. NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    runs = F.regexp_extract_all(c, F.lit(r"[0-9]+|[^0-9]+"), 0)

    def run_key(run: Column) -> Column:
        is_digits = run.rlike("^[0-9]")
        significant = F.regexp_replace(run, "^0+", "")
        return F.struct(
            F.when(is_digits, 0).otherwise(1).alias("kind"),
            F.when(is_digits, F.length(significant)).otherwise(0).alias("digits"),
            F.when(is_digits, significant).otherwise(F.lit("")).alias("value"),
            F.when(is_digits, F.length(run)).otherwise(0).alias("width"),
            F.when(is_digits, F.lit("")).otherwise(run).alias("text"),
        )

    return F.transform(runs, run_key)
