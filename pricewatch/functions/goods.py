"""Column functions that build a good's fields from an answer's raw values."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def product_title(brand: Column, name: Column) -> Column:
    """Brand, one blank, name; not trimmed (a missing brand leaves a leading blank)."""
    return F.concat(brand, F.lit(" "), name)


def major_units(minor: Column) -> Column:
    """Minor units (kopecks) to whole roubles, toward zero: 1 to 99 become 0."""
    return ((minor - minor % 100) / 100).cast("int")


def product_url(template: Column, good_id: Column) -> Column:
    """The product link: ``{id}`` in the market's template replaced by the id (even an empty one)."""
    return F.replace(template, F.lit("{id}"), good_id)
