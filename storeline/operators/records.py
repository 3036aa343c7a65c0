"""Typing the JSON records of API pages by a declared list of fields.

A record type maps each JSON key to a type name, to a mapping of the same form
(an object) or to a list holding one (an array of objects). Objects and arrays may
also come as JSON text.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline import TENANT

ORDER = {
    "id": "long", "name": "string", "email": "string", "created_at": "timestamp", "processed_at": "timestamp",
    "updated_at": "timestamp", "cancelled_at": "timestamp", "financial_status": "string", "currency": "string",
    "total_price": "decimal(18,2)", "customer": {"id": "long", "name": "string", "email": "string"},
    "line_items": [{"id": "long", "product_id": "long", "variant_id": "long", "title": "string",
                    "quantity": "int", "price": "decimal(18,2)"}]}
PRODUCT = {
    "id": "long", "title": "string", "product_type": "string", "status": "string", "created_at": "timestamp",
    "updated_at": "timestamp",
    "variants": [{"id": "long", "inventory_item_id": "long", "sku": "string", "price": "decimal(18,2)"}]}
VARIANT = {"id": "long", "inventory_item_id": "long", "title": "string", "sku": "string",
           "price": "decimal(18,2)", "updated_at": "timestamp"}
INVENTORY_ITEM = {"id": "long", "sku": "string", "cost": "decimal(18,2)", "tracked": "boolean",
                  "country_code_of_origin": "string", "updated_at": "timestamp"}
REFUND = {"id": "long", "created_at": "timestamp", "updated_at": "timestamp", "amount": "decimal(18,2)",
          "note": "string"}


def _texts(fields: Mapping) -> str:
    return "struct<" + ",".join(f"{name}:string" for name in fields) + ">"


def _scalar(text: Column, kind: str) -> Column:
    """``text`` as ``kind``, NULL if it is none; whole numbers and amounts are rounded half up."""
    if kind in ("long", "int"):
        return text.try_cast("decimal(38,0)").try_cast(kind)
    if kind == "boolean":
        return F.when(F.lower(text).isin("true", "false"), text.try_cast("boolean"))
    return text.try_cast(kind)


def _struct(fields: Mapping[str, str]) -> Callable[[Column], Column]:
    """A function that types a struct of texts."""
    return lambda of: F.struct(*[_scalar(of[name], kind).alias(name) for name, kind in fields.items()])


def _spoilt(fields: Mapping[str, str]) -> Callable[[Column], Column]:
    """A function that tells whether a value of a struct of texts is given but fails its type."""
    return lambda of: reduce(or_, [of[name].isNotNull() & _scalar(of[name], kind).isNull()
                                   for name, kind in fields.items()])


def typed_records(records: DataFrame, fields: Mapping) -> DataFrame:
    """``records`` with one column per field in place of the variant ``rec``.

    Missing keys and JSON null give NULL. ``fail_field``, ``fail_reason`` and ``fail_value``
    name the first field that keeps a record from loading: an ``id`` that is missing, or
    any value, also inside objects and arrays, that is not of its type.
    """
    keep = [c for c in records.columns if c != "rec"]
    rows = records.select(*keep, F.expr(f"try_variant_get(rec, '$', '{_texts(fields)}')").alias("_t"))
    nested = {name: kind for name, kind in fields.items() if not isinstance(kind, str)}
    rows = rows.select("*", *[F.expr(
        f"try_variant_get(try_parse_json(_t.{name}), '$', "
        f"'{f'array<{_texts(kind[0])}>' if isinstance(kind, list) else _texts(kind)}')").alias(f"_n_{name}")
        for name, kind in nested.items()])
    values, field = [], F.when(F.col("_t.id").isNull(), F.lit("id"))
    for name, kind in fields.items():
        text, inner = F.col(f"_t.{name}"), F.col(f"_n_{name}") if name in nested else None
        if isinstance(kind, str):
            value, failed = _scalar(text, kind), text.isNotNull() & _scalar(text, kind).isNull()
        elif isinstance(kind, list):
            value = F.transform(inner, _struct(kind[0]))
            failed = text.isNotNull() & (inner.isNull() | F.exists(inner, _spoilt(kind[0])))
        else:
            value = F.when(inner.isNotNull(), _struct(kind)(inner))
            failed = text.isNotNull() & (inner.isNull() | _spoilt(kind)(inner))
        values.append(value.alias(name))
        field = field.when(failed, F.lit(name))
    raw = reduce(lambda found, name: found.when(F.col("fail_field") == name, F.col(f"_t.{name}")), fields,
                 F.when(F.lit(False), F.lit("")))
    return rows.select(*keep, "_t", *values, field.alias("fail_field")).select(
        *keep, *fields, "fail_field",
        F.when(F.col("fail_field").isNotNull(), F.when(raw.isNull(), "missing").otherwise("bad_cast")).alias("fail_reason"),
        raw.alias("fail_value"))


def rejected(typed: DataFrame) -> DataFrame:
    """The records that can't be loaded, with their page, position and reason."""
    return typed.where("fail_field is not null").select(
        "page_id", "position", TENANT, "run_id", F.col("fail_field").alias("field"),
        F.col("fail_reason").alias("reason"), F.col("fail_value").alias("value"))
