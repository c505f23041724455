"""String column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit

from tablecraft.errors import SettingError
from tablecraft.functions.columns import Expression, as_column


def concat_literal(expr: Expression, literal: str, location: str = "append") -> Column:
    """Append or prepend ``literal`` verbatim to ``expr``. Null input returns null."""
    if location not in ("append", "prepend"):
        raise SettingError(f"Unknown location {location!r}; expected append or prepend")
    parts = [as_column(expr), lit(literal)]
    return concat(*(parts if location == "append" else reversed(parts)))
