"""Items with any fields: one schema for all of them, and their values one by one."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagelake.functions import json

#: In a schema text: quoted names, which stay, and type names, which no colon follows.
_TYPE = re.compile(r"(`(?:``|[^`])*`)|OBJECT<>|\b[A-Z]+\b(?:\([0-9, ]*\))?(?!:)")


def struct_of(shape: str) -> T.StructType:
    """The Spark type of values with the given shape, as ``schema_of_variant_agg`` reports it.

    Numbers are BIGINT, or DOUBLE once any has a fraction. What was always null,
    an object without members, or of several kinds is STRING.
    """

    def typed(found: re.Match) -> str:
        name = found.group(0).split("(")[0]
        if found.group(1) or name in ("BIGINT", "BOOLEAN", "ARRAY"):
            return found.group(0)
        return {"OBJECT": "STRUCT", "DECIMAL": "DOUBLE", "DOUBLE": "DOUBLE", "FLOAT": "DOUBLE"}.get(name, "STRING")

    found = T.DataType.fromDDL(_TYPE.sub(typed, shape))
    return found if isinstance(found, T.StructType) else T.StructType()


def schemas(items: DataFrame, group: str) -> dict[str, T.StructType]:
    """One schema per group over the variants in ``item``, found in a single pass."""
    return {row[0]: struct_of(row[1]) for row in items.groupBy(group).agg(F.schema_of_variant_agg("item")).collect()}


def typed_columns(items: DataFrame, schema: T.StructType, added: list[str]) -> DataFrame:
    """Each top-level field of ``item`` as a column of its own, followed by the columns ``added``.

    A field that would take the name of another column, whatever its case, is an
    error that names it.
    """
    taken = {name.lower() for name in added}
    for name in schema.names:
        if name.lower() in taken:
            raise ValueError(f"item field {name!r} has the name of another column")
        taken.add(name.lower())
    columns = [json.get("item", f.name, type_=f.dataType.simpleString()).alias(f.name) for f in schema]
    return items.select(*columns, *added)


def scalar_values(values: DataFrame) -> DataFrame:
    """One row per scalar inside the variants in ``value``, at any depth.

    ``field`` is the path of the value and gets the keys and array positions
    (from 0) on the way, joined by dots; ``value`` becomes text. Nulls and empty
    containers give no row. All other columns are kept.
    """
    kept = [name for name in values.columns if name not in ("field", "value")]
    found = None
    while True:
        scalars = values.select(*kept, "field", json.scalar_text("value").alias("value")).where("value is not null")
        found = scalars if found is None else found.unionByName(scalars)
        elements = F.transform(json.as_array("value"), lambda value, at: F.struct(at.cast("string").alias("key"), value.alias("value")))
        members = F.explode(F.coalesce(F.map_entries(json.as_object("value")), elements))
        inner = values.select(*kept, "field", members.alias("member"))
        values = inner.select(*kept, F.concat_ws(".", "field", "member.key").alias("field"), "member.value")
        if values.isEmpty():
            return found
