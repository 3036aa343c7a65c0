"""Exploding a JSON array column into typed values.

The column may hold a native array, JSON text of an array, or JSON text of a
string that itself holds an array (a value encoded twice); all give the same
rows. Several keys come out of one pass over the column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType


def _as_variant_array() -> Column:
    """``_json_field`` as an array of variants: direct, or unwrapped from a JSON string."""
    return F.coalesce(
        F.expr("try_variant_get(try_parse_json(_json_field), '$', 'array<variant>')"),
        F.expr("try_variant_get(try_parse_json(try_variant_get(try_parse_json(_json_field), "
               "'$', 'string')), '$', 'array<variant>')"))


def explode_json_field(df: DataFrame, column: str, keys: Mapping[str, str],
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per array element of ``column`` with ``keys`` cast to their types.

    ``keys`` maps an element key to a Spark SQL type name; a missing key or a
    value that does not cast gives NULL. ``keep`` names columns to carry along.
    Returns ``keep`` columns, ``element_index`` and one column per key.
    """
    dtype = df.schema[column].dataType
    if isinstance(dtype, ArrayType):
        src = df.select(*keep, F.to_json(F.col(column)).alias("_json_field"))
    elif isinstance(dtype, StringType):
        src = df.select(*keep, F.col(column).alias("_json_field"))
    else:
        src = df.select(*keep, F.to_json(F.col(column)).alias("_json_field"))
    rows = src.select(*keep, F.posexplode(_as_variant_array())
                      .alias("element_index", "_e"))
    values = [F.expr(f"try_variant_get(_e, '$.{key}', '{typ}')").alias(key)
              for key, typ in keys.items()]
    return rows.select(*keep, F.col("element_index").cast("int"), *values)
