"""Which fields JSON records hold, of which types and since when."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TYPES = {"STRING": "string", "BIGINT": "integer", "BOOLEAN": "boolean", "VOID": "null", "DOUBLE": "decimal"}


def type_name(value: Column) -> Column:
    """The JSON type of a variant. Whole numbers of up to 38 digits are integers, unless written with a point."""
    kind = F.schema_of_variant(value)
    known = reduce(lambda found, name: found.when(kind == name, TYPES[name]), TYPES, F.when(F.lit(False), ""))
    return (known.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array")
            .when(kind.rlike(r"^DECIMAL\((19|[23]\d),0\)$"), "integer").otherwise("decimal"))


def _parts(kind: str) -> Column:
    """What the containers of a kind among ``found`` hold, together in one array."""
    read = F.expr(f"transform(found, v -> try_variant_get(v, '$', '{kind}'))")
    return F.filter(read, lambda part: part.isNotNull())


def _inside(level: DataFrame, keep: list[str]) -> DataFrame:
    """The values one step further inside, again one row per record and path."""
    entries = F.flatten(F.transform(_parts("map<string,variant>"), F.map_entries))
    named = (level.select(*keep, "path", entries.alias("entries"))
             .select("*", F.explode(F.array_distinct(F.transform("entries", lambda e: e["key"]))).alias("key"))
             .select(*keep, F.concat_ws(".", "path", "key").alias("path"),
                     F.expr("transform(filter(entries, e -> e.key = key), e -> e.value)").alias("found")))
    elements = level.select(*keep, F.concat(F.coalesce("path", F.lit("")), F.lit("[]")).alias("path"),
                            F.flatten(_parts("array<variant>")).alias("found"))
    return named.unionByName(elements.where(F.size("found") > 0))


def _shape() -> Column:
    """A text that two records share only if they hold the same types at the same paths.

    It is the record's JSON with all strings and numbers alike, and its schema. The schema tells 1 from 1.0, which
    JSON text of a variant does not, except in arrays of mixed types: each record with these has a text of its own.
    """
    text, schema = F.to_json("rec"), F.schema_of_variant("rec")
    plain = F.regexp_replace(text, r"\\.", "")
    plain = F.regexp_replace(plain, r'("[^"]*+":)|"[^"]*+"', '$1"')
    plain = F.regexp_replace(plain, r'(?<=[\[,]|:")-?\d++(?=[,}\]])', "0")
    plain = F.regexp_replace(plain, r'(?<=[\[,]|:")-?\d++\.\d++(?:E-?\d++)?(?=[,}\]])', "0.5")
    kinds = F.regexp_replace(schema, r"DECIMAL\((?:\d|1[0-8]),\d+\)", "DECIMAL")
    return F.when(schema.contains("VARIANT"), F.uuid()).otherwise(F.concat_ws(" ", plain, kinds))


def field_types(records: DataFrame) -> DataFrame:
    """Every path and type inside the variants ``rec``, per ``resource``, with the records and runs that have it.

    Most records are alike in all but their values, so one record stands for all of the same shape. Its paths are
    read level by level. All values that a record has at a path stay together in one row, so a record
    counts once without comparing records.
    """
    keep = ["resource", "alike", "first_run", "last_run"]
    shapes = records.select("resource", "run_id", "rec", _shape().alias("shape")).groupBy("resource", "shape").agg(
        F.first("rec").alias("rec"), F.count(F.lit(1)).alias("alike"),
        F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run")).drop("shape").checkpoint()
    totals = shapes.groupBy("resource").agg(F.sum("alike").alias("resource_records"))
    level = shapes.select(*keep, F.lit(None).cast("string").alias("path"), F.array("rec").alias("found"))
    types = F.explode(F.array_distinct(F.transform("found", type_name))).alias("type")
    counts = []
    while not counts or not level.isEmpty():
        level = _inside(level, keep).checkpoint()
        counts.append(level.select(*keep, "path", types).groupBy("resource", "path", "type").agg(
            F.sum("alike").alias("records"), F.min("first_run").alias("first_run"), F.max("last_run").alias("last_run")))
    return reduce(DataFrame.unionByName, counts).join(totals, "resource").groupBy("resource", "path", "type").agg(
        F.sum("records").alias("records"), F.first("resource_records").alias("resource_records"),
        F.min("first_run").alias("first_run"), F.max("last_run").alias("last_run"))
