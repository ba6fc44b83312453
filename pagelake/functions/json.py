"""JSON decoding as JVM-side column expressions.

Bodies and snapshot texts are parsed once into Spark's VARIANT type. A text
that is not valid JSON parses to SQL NULL, while the JSON literal ``null``
parses to a variant null, so validity and nullness stay distinct.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_PLAIN_KEY = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def parse(text: Column | str) -> Column:
    """VARIANT of a JSON text; NULL when the text is NULL or not valid JSON.

    An object may repeat a key; the last value counts. Spark takes such texts
    for invalid by default, so the session is told to accept them.
    """
    session = SparkSession.getActiveSession()
    if session:
        session.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(text)


def path_of(*keys: str) -> str:
    """A variant path for nested object keys, quoting keys that need it."""
    parts = []
    for key in keys:
        if _PLAIN_KEY.match(key):
            parts.append(f".{key}")
        else:
            escaped = key.replace("\\", "\\\\").replace("'", "\\'")
            parts.append(f"['{escaped}']")
    return "$" + "".join(parts)


def get(value: Column | str, *keys: str, type_: str = "variant") -> Column:
    """Value at a key path as a Spark type; NULL when missing or not convertible."""
    return F.try_variant_get(value, path_of(*keys), type_)


def has_key(value: Column | str, *keys: str) -> Column:
    """True when the key path exists, even if its value is JSON null."""
    return get(value, *keys).isNotNull()


def as_array(value: Column | str) -> Column:
    """ARRAY<VARIANT> when the value is a JSON array, else NULL."""
    return F.try_variant_get(value, "$", "array<variant>")


def elements_of(text: Column | str) -> Column:
    """ARRAY<VARIANT> of a JSON array text, each element parsed by itself; NULL when it is not one."""
    elements = F.transform(F.from_json(text, "array<string>"), parse)
    return F.when(~F.exists(elements, lambda e: e.isNull()), elements)


def array_of(text: Column | str, large: int = 1 << 24) -> Column:
    """ARRAY<VARIANT> of a JSON array text of any size; NULL when it is not one.

    One VARIANT has a size limit, so a text of more than ``large`` bytes that
    does not parse as a whole is parsed element by element.
    """
    return F.coalesce(as_array(parse(text)), F.when(F.octet_length(text) > large, elements_of(text)))


def as_object(value: Column | str) -> Column:
    """MAP<STRING, VARIANT> when the value is a JSON object, else NULL."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def kind(value: Column | str) -> Column:
    """JSON kind of a variant: integer, decimal, string, boolean, object, array, null.

    A number written with a fraction or an exponent parses as DECIMAL or
    DOUBLE, so it is a decimal even when its value is whole (81.0).
    """
    schema = F.schema_of_variant(value)
    return (
        F.when(schema.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("integer"))
        .when(schema.startswith("DECIMAL") | schema.isin("DOUBLE", "FLOAT"), F.lit("decimal"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema == "VOID", F.lit("null"))
        .otherwise(F.lower(schema))
    )


#: A JSON string, or the end of a whole number written with a fraction. Strings
#: match first, so nothing inside them is taken for a number.
_WHOLE_NUMBER = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(?<=[0-9])\.0+(?=[,}\]]|$)'


def canonical(value: Column | str) -> Column:
    """JSON text with sorted keys and normalised numbers, for value comparison."""
    return F.regexp_replace(F.to_json(value), _WHOLE_NUMBER, "$1")


def scalar_text(value: Column | str) -> Column:
    """A scalar variant as text: strings as they are, numbers as plain decimals.

    Numbers have neither exponent nor needless zeros, so 81, 81.0 and 8.1e1 are
    all ``81``. NULL for null, objects and arrays.
    """
    number = F.to_json(value)
    exact = F.coalesce(number.try_cast("decimal(38,18)"), number.try_cast("decimal(38,0)")).cast("string")
    plain = F.when(number.contains("E") | number.contains("e"), F.coalesce(exact, number)).otherwise(number)
    plain = F.when(plain.contains("."), F.regexp_replace(plain, r"\.?0+$", "")).otherwise(plain)
    text = F.try_variant_get(value, "$", "string")
    return F.when(kind(value).isin("integer", "decimal"), plain).when(kind(value).isin("string", "boolean"), text)


def to_text(col: Column | str) -> Column:
    """JSON text of a struct or scalar that keeps fields whose value is null."""
    return F.to_json(col, {"ignoreNullFields": "false"})
