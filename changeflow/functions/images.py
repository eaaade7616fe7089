"""Expressions over row images (column name to JSON value text maps) and record keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEXT_MAP = T.MapType(T.StringType(), T.StringType())


def cell_text(value: Column) -> Column:
    """Value of a dimension cell: the JSON value as text, JSON null as the four letters ``null``."""
    return F.coalesce(value, F.lit("null"))


def render_image(image: Column) -> Column:
    """Render an image as ``{a=1, b=null}``: entries sorted by name, JSON null as ``null``.

    NULL when the image itself is NULL.  Strings compare by UTF-8 bytes, which is
    code-point order.
    """
    entries = F.array_sort(F.map_entries(image))
    parts = F.transform(entries, lambda e: F.concat(e["key"], F.lit("="),
                                                    F.coalesce(e["value"], F.lit("null"))))
    return F.when(image.isNotNull(), F.concat(F.lit("{"), F.array_join(parts, ", "), F.lit("}")))


def key_values_text(key_json: Column) -> Column:
    """Values of a JSON record key in key order, joined by commas; ``null`` when there is no key.

    ``from_json`` into a map keeps the order in which keys were written, which is
    the primary key's column order, not name order.
    """
    parsed = F.from_json(key_json, TEXT_MAP)
    return F.coalesce(F.array_join(F.map_values(parsed), ",", "null"), F.lit("null"))


def has_column(image: Column, name: Column) -> Column:
    """True when the image has the column, even if its value is JSON null."""
    return F.coalesce(F.map_contains_key(image, name), F.lit(False))


def image_get(image: Column, name: Column) -> Column:
    """Image value by a column name held in another column; NULL when absent."""
    return F.try_element_at(image, name)
