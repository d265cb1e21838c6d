"""Tank and product name normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(col: Column | str) -> Column:
    """Trim, collapse white space, and capitalise only words longer than two characters.

    ``'  REGULAR   XL '`` becomes ``'Regular XL'`` and ``'MID-GRADE'`` becomes
    ``'Mid-grade'``. This is deliberately not ``initcap``: short words such as
    grade suffixes keep their case, because the threshold table is keyed on
    names written that way. An all-blank text gives ``''``; NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    words = F.regexp_extract_all(c, F.lit(r"\S+"), 0)

    def fix(word: Column) -> Column:
        head = F.upper(F.substring(word, 1, 1))
        tail = F.lower(F.substr(word, F.lit(2), F.length(word)))
        return F.when(F.length(word) > 2, F.concat(head, tail)).otherwise(word)

    return F.array_join(F.transform(words, fix), " ")
