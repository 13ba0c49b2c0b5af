"""Streaming jobs over export-batch rows (``catalog_updates`` landing as files).

Every job reads a landing folder with ``readStream`` in file order. Re-sent
copies (rows equal in all 14 columns) are dropped by a streaming
``dropDuplicates`` whose state, a digest per row, lives in the query's checkpoint, so a restart
resumes without loss or doubles. Results are kept in versioned tables updated
per micro-batch by ``foreachBatch``; each commit records its epoch, so a replayed
micro-batch is recognised and not applied twice. A micro-batch adds its own rows to the tables as
a new part and leaves earlier parts as they are.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.sources.storage import VersionedStore, write_table
from reelhouse.sources.tables import CATALOG_COLUMNS, UPDATE_COLUMNS, UPDATE_SCHEMA

NEWEST_ORDER = ("batch_id", "exported_at", "received_at")
# A table in this many parts is written anew as one, so a reader never meets more of them.
MOST_PARTS = 32


def row_digest() -> Column:
    """32 bytes that only rows equal in all columns share; NULL and empty text differ."""
    exact = [F.unix_micros(c).alias(c) if c in ("exported_at", "received_at") else F.col(c) for c in UPDATE_COLUMNS]
    return F.unhex(F.sha2(F.to_json(F.struct(*exact)), 256))


def read_batches(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream of export-batch rows in landing order, re-sent copies dropped."""
    stream = (spark.readStream.schema(UPDATE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(landing_dir))
    return stream.withColumn("_digest", row_digest()).dropDuplicates(["_digest"]).drop("_digest")


def _run(query_builder, checkpoint_dir: str, spark: SparkSession, state_partitions: int | None) -> None:
    """Run a query over everything that has landed, then stop.

    ``state_partitions`` sets how many partitions the de-duplication state is
    split into when the query first starts (the checkpoint keeps that number on
    restart); by default the session's ``spark.sql.shuffle.partitions``.
    """
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    if state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        query = query_builder.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest(spark: SparkSession, landing_dir: str, staging_dir: str, checkpoint_dir: str,
           files_per_trigger: int = 1, state_partitions: int | None = None) -> DataFrame:
    """Append each distinct batch row once to ``staging_dir``; returns staging.

    The file sink commits through its own log, so together with the
    checkpointed de-duplication state every row lands exactly once.
    """
    rows = read_batches(spark, landing_dir, files_per_trigger)
    _run(rows.writeStream.format("parquet").option("path", staging_dir).outputMode("append"), checkpoint_dir,
         spark, state_partitions)
    return spark.read.schema(UPDATE_SCHEMA).parquet(staging_dir)


class EpochTables:
    """Versioned tables updated once per micro-batch epoch."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = VersionedStore(spark, root)
        self.spark = spark

    def last_epoch(self) -> int:
        doc = self.store.manifest()
        return -1 if doc is None else int(doc["meta"].get("epoch", -1))

    def current(self, name: str, schema: str) -> DataFrame:
        doc = self.store.manifest()
        if doc is None or name not in doc["tables"]:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*doc["tables"][name])

    def start_run(self) -> dict:
        """A new run folder for one epoch's tables; nothing is visible until commit."""
        return {"dir": self.store.new_run_dir(), "paths": {}}

    def write(self, run: dict, name: str, df: DataFrame) -> DataFrame:
        """Write one table of the run in place of what it held; returns it read back from its files."""
        path = write_table(df, f"{run['dir']}/{name}")
        run["paths"][name] = [path]
        return self.spark.read.schema(df.schema).parquet(path)

    def add(self, run: dict, name: str, df: DataFrame, combine: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
        """Add ``df`` to a table as a new part; returns that part read back.

        When the table has ``MOST_PARTS`` parts, they become one, reduced by ``combine``.
        """
        earlier = (self.store.manifest() or {"tables": {}})["tables"].get(name, [])
        added = self.write(run, name, df)
        parts = earlier + run["paths"][name]
        if len(parts) >= MOST_PARTS:
            whole = self.spark.read.schema(df.schema).parquet(*parts)
            parts = [write_table(combine(whole), f"{run['dir']}/{name}-whole")]
        run["paths"][name] = parts
        return added

    def finish(self, run: dict, epoch: int) -> None:
        self.store.commit(run["paths"], {"epoch": epoch})


def _newest(df: DataFrame) -> DataFrame:
    """Newest row per show_id; rows tied on the order fall back to their other
    columns (NULL lowest), so the winner never depends on how the stream was split."""
    value = F.struct(*[F.col(c) for c in CATALOG_COLUMNS + ("batch_id", "exported_at", "received_at")])
    order = F.struct(*[F.col(c) for c in NEWEST_ORDER], *[F.col(c) for c in CATALOG_COLUMNS])
    best = df.groupBy("show_id").agg(F.max_by(value, order).alias("_s"))
    return best.select(*[F.col(f"_s.{c}").alias(c) for c in CATALOG_COLUMNS + ("batch_id", "exported_at", "received_at")])


LATEST_SCHEMA = ", ".join(
    [f"{c} {'int' if c == 'release_year' else 'string'}" for c in CATALOG_COLUMNS]
    + ["batch_id bigint", "exported_at timestamp", "received_at timestamp"])


def latest_state(spark: SparkSession, landing_dir: str, state_root: str, checkpoint_dir: str,
                 files_per_trigger: int = 1, state_partitions: int | None = None) -> DataFrame:
    """Keyed table of each title's newest state, upserted per micro-batch.

    Newest means highest batch_id, then latest exported_at, then latest
    received_at; a late row replaces the kept state only when it is newer, and
    copies change nothing. Rows with NULL show_id are ignored. Each micro-batch adds the newest
    state of its own titles; reading keeps the newest of all parts.
    """
    tables = EpochTables(spark, state_root)

    def upsert(batch: DataFrame, epoch: int) -> None:
        if epoch <= tables.last_epoch():
            return
        run = tables.start_run()
        tables.add(run, "latest", _newest(batch.filter(F.col("show_id").isNotNull())), _newest)
        tables.finish(run, epoch)

    rows = read_batches(spark, landing_dir, files_per_trigger)
    _run(rows.writeStream.foreachBatch(upsert), checkpoint_dir, spark, state_partitions)
    return _newest(tables.current("latest", LATEST_SCHEMA)).select(*CATALOG_COLUMNS, "batch_id", "exported_at")


PAIRS_SCHEMA = "batch_id bigint, show_id string"
ADDITIONS_SCHEMA = "batch_id bigint, rows bigint, titles bigint, new_titles bigint"
SEEN_SCHEMA = "batch_id bigint, show_id string, exported_at timestamp, received_at timestamp"


def batch_additions(spark: SparkSession, landing_dir: str, known_titles: DataFrame, state_root: str,
                    checkpoint_dir: str, files_per_trigger: int = 1,
                    state_partitions: int | None = None) -> DataFrame:
    """Per batch: distinct rows, distinct titles and titles new to the catalogue.

    A title is new in the lowest batch that carries it, unless ``known_titles``
    (show_id of the base catalogue) holds it. The distinct (batch, show_id) pairs are kept; a
    micro-batch adds those that it is the first to carry, and changes the output table by them. A title that turns up in a
    lower batch than before moves there as a new one.
    """
    tables = EpochTables(spark, state_root)
    known = known_titles.filter(F.col("show_id").isNotNull()).select("show_id").distinct()

    def update(batch: DataFrame, epoch: int) -> None:
        if epoch <= tables.last_epoch():
            return
        run = tables.start_run()
        before = tables.current("pairs", PAIRS_SCHEMA)
        carried = batch.filter(F.col("show_id").isNotNull()).select("batch_id", "show_id").distinct()
        fresh = tables.add(run, "pairs", carried.join(before, ["batch_id", "show_id"], "left_anti").select("batch_id", "show_id"))

        lowest = fresh.groupBy("show_id").agg(F.min("batch_id").alias("now")).join(known, "show_id", "left_anti")
        earlier = before.join(lowest, "show_id", "left_semi").groupBy("show_id").agg(F.min("batch_id").alias("earlier"))
        moved = lowest.join(earlier, "show_id", "left").filter(F.col("earlier").isNull() | (F.col("now") < F.col("earlier")))
        new = moved.select(F.inline(F.array(F.struct(F.col("now").alias("batch_id"), F.lit(1).alias("new_titles")),
                                            F.struct(F.col("earlier").alias("batch_id"), F.lit(-1).alias("new_titles")))))

        none = F.lit(0).cast("long")
        changes = [batch.select("batch_id", F.lit(1).alias("rows"), none.alias("titles"), none.alias("new_titles")),
                   fresh.select("batch_id", none.alias("rows"), F.lit(1).alias("titles"), none.alias("new_titles")),
                   new.filter(F.col("batch_id").isNotNull()).select("batch_id", none.alias("rows"), none.alias("titles"), "new_titles")]
        additions = reduce(DataFrame.unionByName, changes, tables.current("additions", ADDITIONS_SCHEMA))
        tables.write(run, "additions", additions.groupBy("batch_id").agg(
            *[F.sum(c).alias(c) for c in ("rows", "titles", "new_titles")]))
        tables.finish(run, epoch)

    rows = read_batches(spark, landing_dir, files_per_trigger)
    _run(rows.writeStream.foreachBatch(update), checkpoint_dir, spark, state_partitions)
    return tables.current("additions", ADDITIONS_SCHEMA)


def late_rows(spark: SparkSession, landing_dir: str, state_root: str, checkpoint_dir: str,
              files_per_trigger: int = 1, state_partitions: int | None = None) -> DataFrame:
    """Distinct rows that arrived after a row of a later batch had been received.

    State per micro-batch: the distinct rows' (batch, show_id, exported_at,
    received_at). A row is late when a higher batch's earliest received_at is
    strictly earlier than its own; the suffix minimum over batches is a small
    per-batch table.
    """
    tables = EpochTables(spark, state_root)

    def update(batch: DataFrame, epoch: int) -> None:
        if epoch <= tables.last_epoch():
            return
        run = tables.start_run()
        tables.add(run, "seen", batch.select("batch_id", "show_id", "exported_at", "received_at"))
        tables.finish(run, epoch)

    rows = read_batches(spark, landing_dir, files_per_trigger)
    _run(rows.writeStream.foreachBatch(update), checkpoint_dir, spark, state_partitions)
    return late_from_rows(tables.current("seen", SEEN_SCHEMA))


def late_from_rows(seen: DataFrame) -> DataFrame:
    """Rows whose received_at is after the earliest arrival of some higher batch."""
    from pyspark.sql import Window

    earliest = seen.groupBy("batch_id").agg(F.min("received_at").alias("_first"))
    # One row per batch: the suffix minimum runs over a table of batch ids only.
    later = Window.orderBy(F.desc("batch_id")).rowsBetween(Window.unboundedPreceding, -1)
    bounds = earliest.withColumn("_later_first", F.min("_first").over(later)).select("batch_id", "_later_first")
    late = seen.join(bounds, "batch_id").filter(F.col("received_at") > F.col("_later_first"))
    return late.select("batch_id", "show_id", "exported_at", "received_at",
                       F.floor((F.unix_micros("received_at") - F.unix_micros("exported_at")) / F.lit(1_000_000))
                       .cast("long").alias("delay_seconds"))
