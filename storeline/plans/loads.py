"""Loading entity tables from change feeds: full refresh and bookmark upserts.

An ``EntitySpec`` says how one entity table is keyed and which version of a
record wins. ``apply_runs`` applies one or more sync runs to a stored table in
a single set-based job, with the result the run-by-run process gives:

- A tenant's bookmark before run ``r`` is the greatest ``updated_at`` of its
  batches in earlier runs (or the stored bookmark): loading a batch moves the
  bookmark to ``max(bookmark, batch max)``, and rows under the bookmark never
  raise it. So the bookmark of every run is a running maximum over the small
  per-(tenant, run) summary, and no driver loop over runs is needed.
- A Full run keeps the first arrival of each key and replaces the tenant's
  table; an Incremental run keeps rows at or after the bookmark, the newest
  version of each key, and upserts it.
- Per key, the latest run that holds an accepted version wins (all columns,
  or only the spec's update columns, the others keeping their first stored
  value).

Every stored row carries ``_run_id``, the run that last wrote it. Versions
from a run at or before it are ignored, so re-applying a run after a failure
or a restart changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeline import TENANT
from storeline.operators import bookmarks as bm
from storeline.operators import customers as cust
from storeline.operators import sinks, versions
from storeline.session import make_folder

RUN = "_run_id"
BUCKET = "_bucket"
LAYOUT = "_bucket_of_"  # the partition column's name ends with the number of buckets
PART = "_part"
PART_ROWS = 200_000  # of a tenant, sorted by one task and written to one file


@dataclass(frozen=True)
class EntitySpec:
    """How one entity table is keyed, ordered and merged."""

    table: str
    columns: tuple[str, ...]
    key: str = "id"
    # (column, "asc"|"desc") orders: first arrival for a Full run, newest
    # version for an Incremental run. The first entry wins.
    full_order: tuple[tuple[str, str], ...] = ()
    latest_order: tuple[tuple[str, str], ...] = ()
    # Columns overwritten on a match; None means every non-key column.
    update_columns: tuple[str, ...] | None = None
    # Column set to the run's load time on a match.
    stamp_column: str | None = None
    # Whether incremental runs are filtered by the bookmark.
    uses_bookmark: bool = True
    extra: tuple[str, ...] = field(default=())

    @property
    def keys(self) -> list[str]:
        return [TENANT, self.key]


ORDERS = EntitySpec(
    "orders", versions.ORDER_COLUMNS,
    full_order=(("page_no", "asc"), ("position", "asc"), ("fetched_at", "asc")),
    latest_order=(("updated_at", "desc"), ("page_no", "desc"), ("position", "desc"),
                  ("fetched_at", "desc")))
PRODUCTS = EntitySpec(
    "products", versions.PRODUCT_COLUMNS,
    full_order=(("fetched_at", "asc"), ("updated_at", "asc")),
    latest_order=(("updated_at", "desc"), ("fetched_at", "desc")))
VARIANTS = EntitySpec("variants", versions.VARIANT_COLUMNS,
                      full_order=PRODUCTS.full_order, latest_order=PRODUCTS.latest_order)
INVENTORY_ITEMS = EntitySpec("inventory_items", versions.INVENTORY_ITEM_COLUMNS,
                             full_order=PRODUCTS.full_order,
                             latest_order=PRODUCTS.latest_order)
REFUNDS = EntitySpec("refunds", versions.REFUND_COLUMNS,
                     full_order=(("fetched_at", "desc"),),
                     latest_order=(("fetched_at", "desc"),), uses_bookmark=False)
CUSTOMERS = EntitySpec(
    "customers", cust.CUSTOMER_COLUMNS, key="customer_id",
    full_order=(("fetched_at", "asc"), ("page_id", "asc"), ("position", "asc")),
    latest_order=(("updated_at", "desc"), ("fetched_at", "desc"), ("page_id", "desc"),
                  ("position", "desc")),
    update_columns=cust.UPSERT_COLUMNS, stamp_column="updated_at")

SPECS = {s.table: s for s in (CUSTOMERS, ORDERS, PRODUCTS, INVENTORY_ITEMS, REFUNDS, VARIANTS)}


def _rank_key(name: str, direction: str, dtypes: dict[str, str]) -> Column:
    """A sort key that orders descending for both directions (asc is negated)."""
    c = F.col(name)
    if dtypes[name].startswith("timestamp"):
        c = F.unix_micros(c)
    return -c if direction == "asc" else c


def _version_order(spec: EntitySpec, df: DataFrame, full: Column) -> list[Column]:
    """Descending sort keys choosing a run's winning version, Full or Incremental."""
    dtypes = dict(df.dtypes)
    n = max(len(spec.full_order), len(spec.latest_order))
    out = []
    for i in range(n):
        f = _rank_key(*spec.full_order[i], dtypes) if i < len(spec.full_order) else F.lit(None)
        inc = (_rank_key(*spec.latest_order[i], dtypes) if i < len(spec.latest_order)
               else F.lit(None))
        out.append(F.when(full, f).otherwise(inc).desc_nulls_last())
    return out


@dataclass
class RunResult:
    """Rows to write for the touched tenants, and the new bookmark per tenant."""

    table: DataFrame
    bookmarks: DataFrame  # users_stores_id, max_updated_at, load_type, replaced (by a Full run)
    tagged: DataFrame     # every feed row with the bookmark in force and ``_accepted``
    gathered: bool = False  # whether each tenant's rows of ``table`` already lie in few tasks


def _marks_from_starts(per_run: DataFrame, run_starts: DataFrame) -> DataFrame:
    """Fold each tenant's runs into the bookmark before every run, and the last one (``_mark``).

    A run moves the bookmark to its own start if it keeps any record, and it does exactly
    when its newest record reaches the bookmark. So one row per tenant and run decides all
    bookmarks, in one pass over each tenant's runs.
    """
    run = F.struct("run_id", "_run_max", "_f", "start")
    known = per_run if "_b0" in per_run.columns else per_run.withColumn("_b0", F.lit(None).cast("timestamp"))
    runs = known.join(run_starts, [TENANT, "run_id"], "left").groupBy(TENANT).agg(
        F.sort_array(F.collect_list(run)).alias("runs"), F.first("_b0").alias("_b0"))

    def after(state: Column, one: Column) -> Column:
        held = F.when(one["_f"] == 0, state["mark"])  # a Full run starts from nothing
        kept = held.isNull() | F.coalesce(one["_run_max"] >= held, F.lit(False))
        before = F.struct(one["run_id"].alias("run_id"), held.alias("_bookmark"))
        return F.struct(F.when(kept, F.coalesce(one["start"], held)).otherwise(held).alias("mark"),
                        F.concat(state["before"], F.array(before)).alias("before"))

    nothing = F.array().cast("array<struct<run_id:bigint,_bookmark:timestamp>>")
    folded = runs.select(TENANT, F.aggregate("runs", F.struct(F.col("_b0").alias("mark"), nothing.alias("before")), after)
                         .alias("state")).select(TENANT, F.col("state.mark").alias("_mark"), F.inline("state.before"))
    return per_run.join(folded, [TENANT, "run_id"])


def _gathered(rows: DataFrame, sizes: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
    """Bring all versions of a record together, and each tenant's records into as few tasks as its size allows.

    Choosing versions and writing a tenant's files can then share one shuffle of whole records.
    ``sizes`` has one column, the tenant, and a row for every record. Only tenants too large for one
    task are looked up; the column ``_part`` numbers their parts.
    """
    parts = F.ceil(F.count(F.lit(1)) / F.lit(PART_ROWS * buckets))
    large = sizes.groupBy(TENANT).agg(parts.alias("_parts")).where("_parts > 1")
    part = F.pmod(F.hash(*keys), F.coalesce("_parts", F.lit(1)))
    return (rows.join(F.broadcast(large), TENANT, "left").withColumn(PART, part).drop("_parts")
                .repartition(TENANT, BUCKET, PART))


def apply_runs(spec: EntitySpec, rows: DataFrame, *, state: DataFrame | None = None,
               state_bookmarks: DataFrame | None = None, full_runs: Sequence[int] = (),
               load_times: DataFrame | None = None,
               failed_batches: DataFrame | None = None,
               run_starts: DataFrame | None = None, buckets: int = 1) -> RunResult:
    """Apply the runs in ``rows`` in run order to ``state``.

    ``rows``: feed rows with the spec's columns, ``run_id`` and the ordering
    columns. ``state``: the stored table with ``_run_id`` (None when empty).
    ``state_bookmarks``: ``(users_stores_id, last_watermark)``. ``full_runs``:
    run ids loaded in Full mode (a tenant's earliest run in ``rows``).
    ``load_times``: ``(users_stores_id, run_id, load_time)`` for the stamp
    column. ``failed_batches``: ``(users_stores_id, run_id)`` batches to skip.
    ``run_starts``: ``(users_stores_id, run_id, start)``; with it, the bookmark
    is the start of the last run that kept a record, not the greatest ``updated_at``.
    With ``buckets``, the result holds only the buckets of a tenant that its batch reaches; they
    are numbered by a hash of the key in the column ``_bucket``.
    """
    keys = spec.keys
    full = F.col("run_id").isin(list(full_runs)) if full_runs else F.lit(False)
    rows = rows.where(F.col(spec.key).isNotNull()).withColumn("_full", full)
    if failed_batches is not None:
        rows = rows.join(failed_batches.select(TENANT, "run_id").distinct(),
                         [TENANT, "run_id"], "left_anti")

    # Bookmark in force at each (tenant, run): a running max over earlier runs.
    updated = (F.col("updated_at") if spec.uses_bookmark
               else F.lit(None).cast("timestamp"))
    per_run = rows.groupBy(TENANT, "run_id").agg(
        F.max(updated).alias("_run_max"), F.max(F.col("_full").cast("int")).alias("_f"))
    earlier = Window.partitionBy(TENANT).orderBy("run_id").rowsBetween(
        Window.unboundedPreceding, -1)
    per_run = (per_run.withColumn("_prior", F.max("_run_max").over(earlier))
                      .withColumn("_has_full", F.max("_f").over(Window.partitionBy(TENANT))))
    if state_bookmarks is not None:
        sb = state_bookmarks.select(TENANT, bm.effective(F.col("last_watermark")).alias("_b0"))
        per_run = per_run.join(sb, TENANT, "left")
        prior = F.when(F.col("_has_full") == 1, F.col("_prior")).otherwise(
            F.greatest(F.col("_prior"), F.col("_b0")))
    else:
        prior = F.col("_prior")
    if run_starts is None:
        per_run = per_run.withColumn("_bookmark", prior)
    else:
        per_run = _marks_from_starts(per_run, run_starts)

    # One small row per tenant and run: sent to the feed rows, which then stay where they are.
    tagged = rows.join(F.broadcast(per_run.select(TENANT, "run_id", "_bookmark")), [TENANT, "run_id"])
    keep = F.col("_full") | F.col("_bookmark").isNull()
    if spec.uses_bookmark:
        keep = keep | (F.col("updated_at") >= F.col("_bookmark"))
    else:
        keep = F.lit(True)
    tagged = tagged.withColumn("_accepted", keep)
    accepted = tagged.where(keep)

    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    touched = accepted.select(TENANT, bucket.alias(BUCKET)).distinct()
    numbered = None if state is None else state.withColumn(BUCKET, bucket)
    replaced = per_run.where(F.col("_has_full") == 1).select(TENANT).distinct()
    stored = None
    if state is not None:
        # A tenant that a Full run replaces starts from nothing.
        reached = touched.join(replaced, TENANT, "left_anti")
        stored = numbered.join(F.broadcast(reached), [TENANT, BUCKET], "left_semi")

    # Versions from runs at or before the run that last wrote a key are ignored:
    # a retried job or a replayed micro-batch changes nothing.
    cols = [c for c in spec.columns if c not in keys]
    if spec.update_columns is None:
        sorting = {c for c, _ in (*spec.full_order, *spec.latest_order)} - {*keys, *cols}
        found = accepted.select(*keys, *cols, *sorted(sorting), "_full", F.col("run_id").alias(RUN),
                                bucket.alias(BUCKET), F.lit(False).alias("_stored"))
        sizes = rows.select(TENANT)
        if stored is not None:
            # The stored row competes as the first version of the run that wrote it.
            found = found.unionByName(stored.select(*keys, *cols, RUN, BUCKET, F.lit(True).alias("_stored")),
                                      allowMissingColumns=True)
            sizes = sizes.unionByName(stored.select(TENANT))
        table = versions.first_per_key(
            _gathered(found, sizes, keys, buckets), [TENANT, BUCKET, PART, spec.key],
            [F.col(RUN).desc(), F.col("_stored").desc(), *_version_order(spec, found, F.col("_full"))])
    else:
        if stored is not None:
            done = stored.select(*keys, F.col(RUN).alias("_done"))
            accepted = (accepted.join(done, keys, "left")
                        .where(F.col("_done").isNull() | (F.col("run_id") > F.col("_done")))
                        .drop("_done"))
        per_run_winner = versions.first_per_key(accepted, [*keys, "run_id"],
                                                _version_order(spec, accepted, F.col("_full")))
        cand = per_run_winner.select(*keys, *cols, F.col("run_id").alias(RUN))
        if load_times is not None:
            cand = cand.join(load_times.select(TENANT, F.col("run_id").alias(RUN), "load_time"),
                             [TENANT, RUN], "left")
        else:
            cand = cand.withColumn("load_time", F.lit(None).cast("timestamp"))
        if stored is not None:
            cand = cand.unionByName(stored.select(*keys, *cols, RUN)
                                    .withColumn("load_time", F.lit(None).cast("timestamp")))
        update = list(spec.update_columns)
        kept_cols = [c for c in cols if c not in update]
        agg = cand.groupBy(*keys).agg(
            F.min_by(F.struct(*kept_cols), RUN).alias("_first"),
            F.max_by(F.struct(*update, "load_time", *(
                [spec.stamp_column] if spec.stamp_column not in update else [])), RUN)
             .alias("_last"),
            F.max(RUN).alias(RUN), F.count(F.lit(1)).alias("_versions"))
        out = []
        for c in cols:
            if c == spec.stamp_column:
                first_val = F.col(f"_first.{c}") if c in kept_cols else F.col(f"_last.{c}")
                out.append(F.when(F.col("_versions") > 1, F.col("_last.load_time"))
                            .otherwise(first_val).alias(c))
            elif c in update:
                out.append(F.col(f"_last.{c}").alias(c))
            else:
                out.append(F.col(f"_first.{c}").alias(c))
        table = agg.select(*keys, *out, RUN)

    if spec.uses_bookmark:
        marks = per_run.groupBy(TENANT).agg(
            F.max("_run_max").alias("_m"), F.max("_prior").alias("_p"),
            F.max("_has_full").alias("_hf"),
            F.max_by(F.col("_f"), "run_id").alias("_last_full"),
            *([F.first("_mark").alias("_mark")] if run_starts is not None else []),
            *([F.first("_b0", ignorenulls=True).alias("_b0")] if state_bookmarks is not None
              else []))
        new = F.col("_m") if state_bookmarks is None else F.when(
            F.col("_hf") == 1, F.col("_m")).otherwise(F.greatest(F.col("_m"), F.col("_b0")))
        if run_starts is not None:
            new = F.col("_mark")
        marks = marks.select(TENANT, new.alias("max_updated_at"),
                             F.when(F.col("_last_full") == 1, "Full").otherwise("Incremental")
                              .alias("load_type"), (F.col("_hf") == 1).alias("replaced"))
    else:
        # No update time to bookmark: record when the tenant's latest run started.
        starts = rows.groupBy("run_id").agg(F.min("fetched_at").alias("_start"))
        marks = (per_run.join(starts, "run_id")
                 .groupBy(TENANT).agg(F.max_by("_start", "run_id").alias("max_updated_at"))
                 .select(TENANT, "max_updated_at", F.lit("Incremental").alias("load_type"),
                         F.lit(False).alias("replaced")))
    table = table.select(*spec.columns, RUN)
    if buckets > 1:
        table = table.withColumn(BUCKET, bucket)
        if state is not None:
            # A Full run also empties the buckets it has no row for: each gets one row without a
            # key, which reads leave out, so that the write replaces what the bucket held.
            gaps = replaced.withColumn(BUCKET, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)))).join(
                table.select(TENANT, BUCKET).distinct(), [TENANT, BUCKET], "left_anti")
            table = table.unionByName(gaps, allowMissingColumns=True)
    return RunResult(table, marks, tagged, gathered=spec.update_columns is None)


class TableStore:
    """Entity tables and the bookmark table under one root folder."""

    def __init__(self, spark: SparkSession, root: str,
                 initial_bookmarks: DataFrame | None = None, buckets: int = 1):
        """``initial_bookmarks`` stands in for the bookmark table until one is written.

        New tables keep each tenant in ``buckets`` folders by a hash of the record's key. A load then
        rewrites only the folders that its records reach, which pays off once a tenant's
        batch is much smaller than its table. Tables that exist keep their number.
        """
        self.spark, self.buckets = spark, buckets
        self.root = root.rstrip("/")
        self.initial_bookmarks = initial_bookmarks
        make_folder(spark, self.root)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read(self, table: str) -> DataFrame | None:
        stored = sinks.read_stored(self.spark, self.path(table))
        layout = [] if stored is None else [c for c in stored.columns if c.startswith(LAYOUT)]
        return stored.where(F.col(RUN).isNotNull()).drop(*layout) if layout else stored

    def buckets_of(self, table: str) -> int:
        """How many buckets the stored table has for each tenant, or would get."""
        stored = sinks.read_stored(self.spark, self.path(table))
        if stored is None:
            return self.buckets
        return next((int(c.removeprefix(LAYOUT)) for c in stored.columns if c.startswith(LAYOUT)), 1)

    def bookmarks(self) -> DataFrame | None:
        versions_ = sinks.finished(self.spark, self.path("_bookmarks"), "version-")
        if not versions_:
            return self.initial_bookmarks
        return self.spark.read.parquet(f"{self.path('_bookmarks')}/version-{versions_[-1]}")

    def write(self, table: str, rows: DataFrame, gathered: bool = False) -> None:
        if BUCKET not in rows.columns:
            sinks.write_tenants(rows, self.path(table), gathered=gathered)
        else:
            layout = f"{LAYOUT}{self.buckets_of(table)}"
            sinks.write_tenants(rows.withColumnRenamed(BUCKET, layout), self.path(table), TENANT, layout,
                                gathered=gathered)

    def write_bookmarks(self, rows: DataFrame) -> None:
        """Write the bookmark table, which is small (tenants x tables), as a new version.

        The version before stays in force until the new one is complete, so a
        crash never loses bookmarks.
        """
        last = sinks.finished(self.spark, self.path("_bookmarks"), "version-")
        (rows.select(*bm.BOOKMARK_COLUMNS).coalesce(1).write.mode("overwrite")
             .parquet(f"{self.path('_bookmarks')}/version-{last[-1] + 1 if last else 1}"))

    def advanced(self, results: dict[str, RunResult]) -> DataFrame:
        """The bookmark table after the loads in ``results`` (by table name)."""
        current = self.bookmarks()
        if current is None:
            current = self.spark.createDataFrame([], bm.BOOKMARK_SCHEMA)
        out = current.where(~F.col("table_name").isin(list(results)))
        for table, result in results.items():
            mine = current.where(F.col("table_name") == table)
            out = out.unionByName(_merge_marks(mine, result.bookmarks, table))
        return out

    def commit(self, results: dict[str, RunResult]) -> None:
        """Advance the bookmarks of several tables in one write.

        Call only after every listed table's data write has committed.
        """
        self.write_bookmarks(self.advanced(results))

    def load(self, spec: EntitySpec, rows: DataFrame, commit: bool = True,
             into: TableStore | None = None, **kw) -> RunResult:
        """Apply runs to the stored table, write it, then advance the bookmarks.

        With ``commit=False`` the bookmarks are left to the caller
        (``commit`` after several tables). With ``into``, the touched tenants
        and the bookmarks are written to that store, and this one stays as it is.
        """
        target = into or self
        state = self.read(spec.table)
        marks = self.bookmarks()
        state_marks = None
        if marks is not None and spec.uses_bookmark:
            state_marks = marks.where(F.col("table_name") == spec.table).select(
                TENANT, "last_watermark")
        result = apply_runs(spec, rows, state=state, state_bookmarks=state_marks,
                            buckets=target.buckets_of(spec.table), **kw)
        # Dynamic overwrite reads the old partitions in the tasks and swaps
        # them only at job commit, so the table can be its own input.
        target.write(spec.table, result.table, result.gathered)
        if commit:
            target.write_bookmarks(self.advanced({spec.table: result}))
        return result


def _merge_marks(mine: DataFrame, new: DataFrame, table: str) -> DataFrame:
    """The bookmarks of one table after a load. A tenant whose table a Full run replaced starts anew, also
    if later runs followed it: what an older bookmark stood for is no longer stored."""
    j = mine.drop("table_name").join(new.withColumnRenamed("load_type", "_lt"), TENANT,
                                     "full_outer")
    touched = F.col("_lt").isNotNull()
    return j.select(TENANT, F.lit(table).alias("table_name"),
                    F.when(touched, F.col("_lt")).otherwise(F.col("load_type")).alias("load_type"),
                    F.when(F.col("replaced"), F.coalesce("max_updated_at", "last_watermark"))
                     .when(touched, F.greatest("max_updated_at", "last_watermark"))
                     .otherwise(F.col("last_watermark")).alias("last_watermark"))
