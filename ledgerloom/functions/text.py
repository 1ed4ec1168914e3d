"""Text measures and normal forms used by the width checks and audits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_bytes(col: str | Column) -> Column:
    """Length in UTF-8 bytes, the unit of the warehouse's column widths."""
    c = F.col(col) if isinstance(col, str) else col
    return F.octet_length(c)


def _fold_udf():
    # Built inside a function so the serialized helper carries its own code and
    # executors need nothing but pandas and the standard library.
    def fold(values):
        import unicodedata

        def one(value):
            if value is None:
                return None
            decomposed = unicodedata.normalize("NFD", value)
            kept = "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))
            return kept.strip().lower()

        return values.map(one)

    return F.pandas_udf(fold, "string")


def fold_variant(col: str | Column) -> Column:
    """Normal form that ignores case, surrounding white space and accents.

    Accents are removed by canonical decomposition (NFD) and dropping the
    combining marks.  Spark has no Unicode normalisation function, so this is
    an Arrow-batched helper; callers apply it to distinct values only.
    """
    c = F.col(col) if isinstance(col, str) else col
    return _fold_udf()(c)
