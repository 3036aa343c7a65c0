"""Customer records: id cleaning, typed parsing, quarantine and current state.

Records come from ``sources.pages.page_elements`` as variants. The record
schema is declared here field by field (``CUSTOMER_FIELDS``) and never
inferred. A record whose value fails its cast is not loaded: it goes to the
quarantine with the first failing field, and the rest of the batch proceeds.

Cast rules, as the stored customers table defines them:

- ``id``: a JSON number or numeric text, read as an exact decimal and rounded
  half up to a 64-bit integer.
- timestamps: ISO text with an offset, stored as a UTC instant.
- ``orders_count``, ``last_order_id``: integers (``'3.0'`` fails).
- ``total_spent``: a decimal rounded half up to 2 places (``'n/a'`` fails).
- ``verified_email``, ``tax_exempt``: JSON booleans only.
- ``''`` becomes NULL in last_order_id, note, multipass_identifier, tags,
  last_order_name and phone, and nowhere else.
- JSON-valued fields are kept as compact JSON text; ``addresses`` given as a
  string holding an array is unwrapped to that array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline import TENANT
from storeline.operators.ranking import rank_within
from storeline.operators.versions import first_per_key

# The typed customer columns and the kind of cast each one takes.
CUSTOMER_FIELDS = (
    ("created_at", "timestamp"), ("updated_at", "timestamp"),
    ("first_name", "text"), ("last_name", "text"),
    ("orders_count", "integer"), ("state", "text"),
    ("total_spent", "money"), ("last_order_id", "integer_or_empty"),
    ("note", "text_or_empty"), ("verified_email", "boolean"),
    ("multipass_identifier", "text_or_empty"), ("tax_exempt", "boolean"),
    ("tags", "text_or_empty"), ("last_order_name", "text_or_empty"),
    ("email", "text"), ("phone", "text_or_empty"), ("currency", "text"),
    ("addresses", "json_array"), ("tax_exemptions", "json"),
    ("email_marketing_consent", "json"), ("sms_marketing_consent", "json"),
    ("admin_graphql_api_id", "text"), ("default_address", "json"),
)
# Fields checked for a failing cast, in the order the first failure is reported.
CHECKED_FIELDS = ("created_at", "updated_at", "orders_count", "total_spent",
                  "last_order_id", "verified_email", "tax_exempt")
# Columns of the stored customers table.
CUSTOMER_COLUMNS = (TENANT, "customer_id") + tuple(name for name, _ in CUSTOMER_FIELDS)
# Columns overwritten when an upsert matches an existing customer.
UPSERT_COLUMNS = ("first_name", "last_name", "addresses", "email", "phone",
                  "orders_count", "total_spent")
PARSED_COLUMNS = ("page_id", "position", TENANT, "run_id", "customer_id",
                  "created_at", "updated_at", "first_name", "last_name", "orders_count",
                  "state", "total_spent", "last_order_id", "note", "verified_email",
                  "multipass_identifier", "tax_exempt", "tags", "last_order_name",
                  "email", "phone", "currency")

INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# Every field read as text in one pass over the record (numbers keep their
# exact digits, objects and arrays become compact JSON text).
TEXT_STRUCT = "struct<" + ",".join(
    f"{name}:string" for name in ("id", *(n for n, _ in CUSTOMER_FIELDS))) + ">"
# Fields whose JSON type is checked: booleans must be JSON booleans, and
# addresses may be a string holding an array.
TYPE_CHECKED = ("verified_email", "tax_exempt", "addresses")


def _field(rec: str, name: str) -> Column:
    """The field as a variant; SQL NULL when the key is missing."""
    return F.expr(f"variant_get({rec}, '$.{name}')")


def _present(v: Column) -> Column:
    """The key exists and holds a non-null JSON value."""
    return v.isNotNull() & ~F.is_variant_null(v)


def _text(rec: str, name: str) -> Column:
    """Text of a scalar field (string content, or the number/boolean as text)."""
    v = _field(rec, name)
    scalar = F.expr(f"try_variant_get({rec}, '$.{name}', 'string')")
    return F.when(_present(v), F.coalesce(scalar, F.to_json(v)))


def _raw(rec: str, name: str) -> Column:
    """Raw JSON text of the field; NULL when the key is missing."""
    v = _field(rec, name)
    return F.when(v.isNotNull(), F.to_json(v))


def record_id(rec: str = "rec") -> tuple[Column, Column, Column]:
    """(id, reason, raw) for a record's id: reason is NULL, 'missing' or 'not_numeric'."""
    v = _field(rec, "id")
    text = _text(rec, "id")
    exact = text.try_cast("decimal(38,0)").try_cast("long")
    reason = (F.when(~_present(v), F.lit("missing"))
               .when(exact.isNull(), F.lit("not_numeric")))
    return exact, reason, _raw(rec, "id")


def clean_ids(records: DataFrame, rec: str = "rec") -> DataFrame:
    """Records with a usable id: page_id, position, tenant and the exact integer id."""
    cid, reason, _ = record_id(rec)
    return (records.withColumn("id", cid).where(reason.isNull())
                   .select("page_id", "position", TENANT, "id"))


def rejected_ids(records: DataFrame, rec: str = "rec") -> DataFrame:
    """Records whose id is given but is no number, with its raw text."""
    _, reason, raw = record_id(rec)
    return records.where(reason == "not_numeric").select(
        "page_id", "position", TENANT, "run_id", F.lit("id").alias("field"),
        reason.alias("reason"), raw.alias("value"))


def _typed(name: str, kind: str) -> tuple[Column, Column]:
    """(value, failed) for one field, from the text column ``_t.<name>``."""
    text = F.col(f"_t.{name}")
    no = F.lit(False)
    if kind == "text":
        return text, no
    if kind == "text_or_empty":
        return F.nullif(text, F.lit("")), no
    if kind == "timestamp":
        val = text.try_cast("timestamp")
        return val, text.isNotNull() & val.isNull()
    if kind in ("integer", "integer_or_empty"):
        src = F.nullif(text, F.lit("")) if kind == "integer_or_empty" else text
        val = F.when(src.rlike(INTEGER_TEXT), F.trim(src).try_cast("long"))
        return val, src.isNotNull() & val.isNull()
    if kind == "money":
        val = text.try_cast("decimal(18,2)")
        return val, text.isNotNull() & val.isNull()
    if kind == "boolean":
        kind_col = F.col(f"_type_{name}")
        is_bool = kind_col == F.lit("BOOLEAN")
        val = F.when(is_bool, text.try_cast("boolean"))
        return val, text.isNotNull() & ~is_bool
    if kind == "json":
        return text, no
    if kind == "json_array":
        # A string holding an array is unwrapped to the array; any other
        # string keeps its JSON form (quoted).
        is_text = F.col(f"_type_{name}") == F.lit("STRING")
        inner = F.try_parse_json(text)
        as_array = F.when(F.schema_of_variant(inner).startswith("ARRAY"), F.to_json(inner))
        quoted = F.to_json(F.expr(f"variant_get(rec, '$.{name}')"))
        return F.when(is_text, F.coalesce(as_array, quoted)).otherwise(text), no
    raise ValueError(kind)


def parse_records(records: DataFrame, rec: str = "rec") -> DataFrame:
    """Type every record; adds ``customer_id``, the typed fields and the failure.

    ``fail_field``, ``fail_reason`` and ``fail_value`` are NULL for records
    that load, and name the first failing field otherwise. The record is read
    once into a struct of texts, and the casts work on plain columns, which
    keeps the projections small enough for whole-stage code generation.
    """
    cid, id_reason, id_raw = record_id(rec)
    texts = records.select(
        "*", F.expr(f"try_variant_get({rec}, '$', '{TEXT_STRUCT}')").alias("_t"),
        cid.alias("customer_id"), id_reason.alias("_id_reason"), id_raw.alias("_id_raw"),
        *[F.schema_of_variant(_field(rec, n)).alias(f"_type_{n}") for n in TYPE_CHECKED])
    typed_cols, fails = [], []
    for name, kind in CUSTOMER_FIELDS:
        value, failed = _typed(name, kind)
        typed_cols.append(value.alias(name))
        if name in CHECKED_FIELDS:
            fails.append((name, failed.alias(f"_fail_{name}")))
    typed = texts.select(*records.columns, "customer_id", "_id_reason", "_id_raw", *typed_cols,
                         *[f for _, f in fails])
    field = F.when(F.col("_id_reason").isNotNull(), F.lit("id"))
    for name, _ in fails:
        field = field.when(F.col(f"_fail_{name}"), F.lit(name))
    reason = F.when(F.col("_id_reason").isNotNull(), F.col("_id_reason")).when(
        field.isNotNull(), F.lit("bad_cast"))
    raw = F.when(F.col("_id_reason").isNotNull(), F.col("_id_raw")).when(
        field.isNotNull(), F.to_json(F.expr(f"variant_get({rec}, concat('$.', fail_field))")))
    out = typed.withColumn("fail_field", field).withColumn("fail_reason", reason)
    out = out.withColumn("fail_value", raw)
    return out.drop("_id_reason", "_id_raw", *[f"_fail_{n}" for n, _ in fails])


def parse_customers(records: DataFrame) -> DataFrame:
    """Records that load, with the 22 typed columns the report shows."""
    return parse_records(records).where(F.col("fail_field").isNull()).select(*PARSED_COLUMNS)


def quarantine(records: DataFrame) -> DataFrame:
    """Records that cannot be loaded, with the first failing field and its raw text."""
    return rejected(parse_records(records))


def rejected(typed: DataFrame) -> DataFrame:
    """The quarantine rows of records already typed by ``parse_records``."""
    return (typed.where(F.col("fail_field").isNotNull())
            .select("page_id", "position", TENANT, "run_id",
                    F.col("fail_field").alias("field"), F.col("fail_reason").alias("reason"),
                    F.col("fail_value").alias("value")))


def newest_customers(parsed: DataFrame) -> DataFrame:
    """Per tenant and customer, the loaded record with the greatest updated_at.

    Ties go to the latest arrival: the page's fetched_at, then page_id, then
    the position in the page. ``parsed`` needs a ``fetched_at`` column.
    """
    order = [F.col("updated_at").desc_nulls_last(), F.col("fetched_at").desc_nulls_last(),
             F.col("page_id").desc_nulls_last(), F.col("position").desc_nulls_last()]
    return first_per_key(parsed, [TENANT, "customer_id"], order)


def recent_customers(current: DataFrame) -> DataFrame:
    """Customers of each tenant by last update, newest first, NULL update first."""
    order = [F.col("updated_at").desc_nulls_first(), F.col("customer_id").asc()]
    shown = ("customer_id", "updated_at", "first_name", "last_name", "email")
    return rank_within(current.select(TENANT, *shown), [TENANT], order).select(
        TENANT, "rank", *shown)


ADDRESS_SCHEMA = "array<struct<city:string,country_code:string,zip:string,default:boolean>>"


def explode_addresses(current: DataFrame) -> DataFrame:
    """One row per address of each customer; the stored text is a JSON array."""
    elems = F.expr("try_variant_get(try_parse_json(addresses), '$', 'array<variant>')")
    rows = current.select(TENANT, "customer_id", F.posexplode(elems).alias("address_index", "a"))

    def txt(name):
        a = F.col("a")
        v = F.expr(f"variant_get(a, '$.{name}')")
        return F.when(v.isNotNull() & ~F.is_variant_null(v),
                      F.coalesce(F.expr(f"try_variant_get(a, '$.{name}', 'string')"),
                                 F.to_json(v)))

    default = F.expr("try_variant_get(a, '$.default', 'boolean')")
    return rows.select(TENANT, "customer_id", F.col("address_index").cast("int"),
                       txt("city").alias("city"), txt("country_code").alias("country_code"),
                       txt("zip").alias("zip"), default.alias("is_default"))
