"""Strict JSON parsing and typed field access on parsed documents.

A body is parsed once into a VARIANT with ``try_parse_json`` (strict JSON: no
bare NaN, no truncated input; of a repeated name the last value counts). Fields are read with their
JSON type checked, so ``"warm"`` in a numeric field or an object where an
array is expected gives NULL instead of a silently converted value.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_JSON_SPACE = r"^[ \t\n\r]*$"


def parse(body: Column) -> Column:
    """The body parsed as strict JSON, or NULL when it is not exactly one valid JSON value.

    The parser stops after the first value and tolerates what follows. So the body
    is read as the first of two elements; only if nothing else stands between them
    is the second one, a hash of the body, in its place. Repeated names are allowed
    by a setting of the session, which this function switches on.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    pair = F.try_parse_json(followed_by_hash(body))
    alone = (F.try_variant_get(pair, "$[1]", "string") == body_hash(body)) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(pair, "$[0]", "variant"))


def body_hash(body: Column) -> Column:
    return F.hex(F.xxhash64(body))


def followed_by_hash(body: Column) -> Column:
    """An array of the body and its hash, as JSON text."""
    return F.concat(F.lit("["), body, F.lit(',"'), body_hash(body), F.lit('"]'))


def is_blank(body: Column) -> Column:
    """True for an empty or whitespace-only body."""
    return F.coalesce(body.rlike(_JSON_SPACE), F.lit(True))


def is_object(body: Column, parsed: Column) -> Column:
    """True when the body is exactly one JSON object."""
    return F.coalesce(parsed.isNotNull() & F.ltrim(body, F.lit(" \t\n\r")).startswith("{"), F.lit(False))


def body_state(body: Column, parsed: Column) -> Column:
    """'empty', 'malformed' or 'valid' for a landed file body."""
    return (
        F.when(is_blank(body), F.lit("empty"))
        .when(is_object(body, parsed), F.lit("valid"))
        .otherwise(F.lit("malformed"))
    )


def node(parsed: Column, path: str) -> Column:
    """The value at a JSON path as a VARIANT (SQL NULL when the path is absent)."""
    return F.try_variant_get(parsed, path, "variant")


def json_type(value: Column) -> Column:
    """JSON type of a VARIANT value: BIGINT, DECIMAL(p,s), DOUBLE, STRING, OBJECT<..>, ARRAY<..>, VOID."""
    return F.schema_of_variant(value)


# Each helper takes the node and, optionally, its already computed JSON type
# (``json_type(value)``), so that a type is computed once per field and row.


def is_number(value: Column, kind: Column | None = None) -> Column:
    t = json_type(value) if kind is None else kind
    return (t == "BIGINT") | (t == "DOUBLE") | t.startswith("DECIMAL")


def as_string(value: Column, kind: Column | None = None) -> Column:
    """The value when it is a JSON string, else NULL."""
    t = json_type(value) if kind is None else kind
    return F.when(t == "STRING", F.try_variant_get(value, "$", "string"))


def as_double(value: Column, kind: Column | None = None) -> Column:
    """The value when it is a JSON number, as DOUBLE, else NULL."""
    return F.when(is_number(value, kind), F.try_variant_get(value, "$", "double"))


def is_whole(value: Column, kind: Column | None = None) -> Column:
    """True when the value is a JSON number without a fractional part."""
    d = as_double(value, kind)
    return is_number(value, kind) & (d == F.floor(d))


def as_integer(value: Column, sql_type: str = "int", kind: Column | None = None) -> Column:
    """The value when it is a whole JSON number that fits ``sql_type``, else NULL."""
    return F.when(is_whole(value, kind), F.try_variant_get(value, "$", sql_type))


def as_array(value: Column, element_ddl: str, kind: Column | None = None) -> Column:
    """The value when it is a JSON array, with elements read as ``element_ddl``."""
    t = json_type(value) if kind is None else kind
    return F.when(t.startswith("ARRAY"), F.try_variant_get(value, "$", f"array<{element_ddl}>"))


def is_array(value: Column, kind: Column | None = None) -> Column:
    t = json_type(value) if kind is None else kind
    return F.coalesce(t.startswith("ARRAY"), F.lit(False))
