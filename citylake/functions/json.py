"""Reading nested payload fields with defaults."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_get(col: Column | str, *path: str, default=None) -> Column:
    """Field ``path`` of a struct column, or ``default`` when any step or the value is null."""
    c = F.col(col) if isinstance(col, str) else col
    for step in path:
        c = c.getField(step)
    return c if default is None else F.coalesce(c, F.lit(default))


def json_path_get(col: Column | str, path: str, default=None) -> Column:
    """A JSON text field by JSONPath, such as ``$.meta.page``; ``default`` when absent or null."""
    c = F.get_json_object(F.col(col) if isinstance(col, str) else col, path)
    return c if default is None else F.coalesce(c, F.lit(default))
