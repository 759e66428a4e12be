"""Text normalization helpers that Spark's built-in functions cannot express.

Spark has no Unicode decomposition, so city spellings are normalized in an Arrow-batched
pandas UDF. Jobs apply it to distinct spellings only, never per raw row.

The UDF body is built inside a function, so it is shipped to the Python workers by value:
the workers need only the standard library, not this package on their import path.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _text_folder() -> Callable[[str | None], str | None]:
    import unicodedata

    def fold(value: str | None) -> str | None:
        if value is None:
            return None
        decomposed = unicodedata.normalize("NFD", value.strip(" ").lower())
        return "".join(ch for ch in decomposed if not unicodedata.combining(ch))

    return fold


fold_text = _text_folder()
fold_text.__doc__ = "Trim blanks, lower-case, decompose (NFD) and drop combining marks."


def folded(c: Column) -> Column:
    """Column form of :func:`fold_text` ('São Paulo ' and 'sao paulo' agree)."""
    fold = _text_folder()

    def fold_series(values):
        return values.map(fold, na_action="ignore")

    return pandas_udf(fold_series, StringType())(c)


def composed(c: Column) -> Column:
    """Text in Unicode's composed form (NFC), in which a letter with an accent is one character."""
    import unicodedata

    def compose_series(values):
        return values.map(lambda value: unicodedata.normalize("NFC", value), na_action="ignore")

    return pandas_udf(compose_series, StringType())(c)
