"""Flatten nested structs into top-level columns named by their path."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _leaves(dtype: T.DataType, path: list[str]) -> list[tuple[list[str], T.DataType]]:
    if isinstance(dtype, T.StructType):
        out = []
        for field in dtype.fields:
            out.extend(_leaves(field.dataType, path + [field.name]))
        return out
    return [(path, dtype)]


def flatten(df: DataFrame, sep: str = "_") -> DataFrame:
    """One ``select`` that turns every struct leaf into a column ``a_b_c``.

    Arrays (also arrays of structs) and maps stay whole, as single columns.
    """
    cols: list[Column] = []
    for field in df.schema.fields:
        for path, _ in _leaves(field.dataType, [field.name]):
            c = F.col(path[0])
            for part in path[1:]:
                c = c.getField(part)
            cols.append(c.alias(sep.join(path)))
    return df.select(*cols)
