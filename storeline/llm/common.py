"""Small helpers that the corpus operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.session import checkpoint_root, scratch_folder, ship_package

BROADCAST_ROWS, BROADCAST_BYTES = 2_000_000, 64_000_000
BATCH = {"spark.sql.execution.arrow.maxRecordsPerBatch": 1000, "spark.sql.execution.arrow.maxBytesPerBatch": 4_000_000}


def prepare(spark: SparkSession) -> None:
    """Settings for Python on executors: this package, and batches of at most 1,000 rows and 4 MB
    (or one row), as a row holds a whole text."""
    ship_package(spark)
    for name, most in BATCH.items():
        if not 0 < int(spark.conf.get(name).rstrip("b")) <= most:
            spark.conf.set(name, str(most))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores behind it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` with the column ``name``, a number that no other row has.

    Ids can be missing or repeated. The rows are written to the shared checkpoint folder, so that
    their numbers stay the same whenever they are read.
    """
    path = f"{scratch_folder(df.sparkSession, 'rows')}/rows"
    df.withColumn(name, F.monotonically_increasing_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def kept_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that writes a DataFrame as a compressed table in the shared folder and reads it
    again; the tables are deleted at the end of the block, so results must be :func:`cut` in it."""
    folder = scratch_folder(spark, "tables")

    def keep(df: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield keep
    finally:
        where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)


def if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` (already :func:`cut`) with a broadcast hint if it has at most ``rows`` rows and 64 MB;
    a larger one is joined by shuffling."""
    wide = [F.octet_length(F.to_json(F.struct(name))) for name, kind in df.dtypes if kind[:5] in ("array", "struc", "map<s", "strin", "binar")]
    n, size = df.agg(F.count("*"), F.coalesce(F.sum(sum(wide, F.lit(8 * len(df.columns)))), F.lit(0))).first()
    return F.broadcast(df) if n <= rows and size <= BROADCAST_BYTES else df


def in_groups(work: Callable[[pd.DataFrame], Iterable[pd.DataFrame]], key: str):
    """A function for ``mapInPandas`` that calls ``work`` on the rows of each ``key``.

    The partition must be sorted by ``key``. It costs less than ``applyInPandas``
    where most groups have a few rows.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            keys = batch[key].to_numpy()
            starts = [0, *((keys[1:] != keys[:-1]).nonzero()[0] + 1).tolist(), len(batch)]
            for a, b in zip(starts, starts[1:]):
                if held and held[-1][key].iloc[-1] != keys[a]:
                    yield from work(pd.concat(held, ignore_index=True))
                    held = []
                held.append(batch.iloc[a:b])
        if held:
            yield from work(pd.concat(held, ignore_index=True))
    return run
