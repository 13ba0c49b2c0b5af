"""Versioned Parquet storage: new folders per write, manifests committed last.

Plain Parquet has no transactions, so every write goes to a fresh run folder and
becomes visible only when a manifest naming its folders is created. Readers
follow the newest manifest, so they never see a partial or mixed version, a
stopped run leaves nothing visible, and nothing already written is overwritten
or deleted. One writer per store is assumed.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.session import COMPRESSION


class RunStopped(RuntimeError):
    """Raised to stop a write midway (used to exercise restart behaviour)."""


class PublishRejected(RuntimeError):
    """Raised when blocking checks fail; the run stays invisible."""

    def __init__(self, message: str, failures: list[str]):
        super().__init__(message)
        self.failures = failures


class VersionedStore:
    """A folder of committed versions; each maps table names to data folders.

    A version's manifest also keeps the tables' schemas, the SQL of its views and, per
    table, the highest sequence number given out, so a new session needs nothing else.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = lambda p: jvm.org.apache.hadoop.fs.Path(p)
        self._fs = self._path(self.root).getFileSystem(conf)

    # -- low-level file helpers -------------------------------------------------
    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path(path)))

    def _write_text(self, path: str, text: str) -> None:
        out = self._fs.create(self._path(path), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def _read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    # -- versions ------------------------------------------------------------
    @property
    def manifest_dir(self) -> str:
        return f"{self.root}/_manifests"

    def versions(self) -> list[int]:
        if not self._exists(self.manifest_dir):
            return []
        found = []
        for status in self._fs.listStatus(self._path(self.manifest_dir)):
            name = status.getPath().getName()
            if name.endswith(".json") and name[:-5].isdigit():
                found.append(int(name[:-5]))
        return sorted(found)

    def manifest(self, version: int | None = None) -> dict | None:
        versions = self.versions()
        if not versions:
            return None
        v = versions[-1] if version is None else version
        doc = json.loads(self._read_text(f"{self.manifest_dir}/{v:010d}.json"))
        doc["version"] = v
        return doc

    def new_run_dir(self) -> str:
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        return f"{self.root}/runs/{stamp}-{uuid.uuid4().hex[:12]}"

    def commit(self, tables: dict[str, list[str]], meta: dict | None = None, schemas: dict[str, str] | None = None,
               views: dict[str, str] | None = None, high_water: dict[str, int] | None = None) -> int:
        """Create the next manifest; this single file is the completion marker.

        It is written under another name and then renamed, so readers meet it whole
        or not at all, and a run stopped before the rename leaves the current version as it was.
        """
        versions = self.versions()
        v = (versions[-1] + 1) if versions else 1
        doc = {"tables": tables, "meta": meta or {}, "committed_at": time.time(), "schemas": schemas or {},
               "views": views or {}, "high_water": high_water or {}}
        draft, final = f"{self.manifest_dir}/{uuid.uuid4().hex}.draft", f"{self.manifest_dir}/{v:010d}.json"
        self._write_text(draft, json.dumps(doc, sort_keys=True))
        if self._exists(final) or not self._fs.rename(self._path(draft), self._path(final)):
            raise FileExistsError(f"version {v} under {self.root} was committed by another run")
        return v

    def table_paths(self, table: str, version: int | None = None) -> list[str]:
        doc = self.manifest(version)
        if doc is None or table not in doc["tables"]:
            raise KeyError(f"no committed table {table!r} under {self.root}")
        return list(doc["tables"][table])

    def schema(self, table: str, version: int | None = None) -> StructType | None:
        """The declared schema of a table, with its required columns; None for versions that kept none."""
        kept = (self.manifest(version) or {}).get("schemas", {}).get(table)
        return StructType.fromJson(json.loads(kept)) if kept else None

    def read(self, table: str, version: int | None = None) -> DataFrame:
        paths, schema = self.table_paths(table, version), self.schema(table, version)
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(*paths)


def write_table(df: DataFrame, path: str) -> str:
    """Write one table to a folder that must not exist yet (never overwrites)."""
    df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
    return path


def write_numbered(df: DataFrame, path: str, sequence: str) -> int:
    """Write a table as ``write_table`` does; returns the highest ``sequence`` seen on the way, -1 without any."""
    seen = Observation()
    write_table(df.observe(seen, F.max(sequence).alias("top")), path)
    top = seen.get["top"]
    return -1 if top is None else top


def stage(store: VersionedStore, df: DataFrame, mode: str = "overwrite", table: str = "staging",
          stop_midway: bool = False, sequence: str = "source_seq") -> int:
    """Stage an export: ``overwrite`` replaces what staging holds, ``append`` adds to it.

    The rows go to a new part folder; the manifest naming the parts is written
    last, so a run stopped before it leaves staging as it was. Where the export has a column ``sequence``, the manifest
    keeps its highest number, from which ``append_by_name`` goes on.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    part = f"{store.new_run_dir()}/{table}"
    if sequence in df.columns:
        top = {table: write_numbered(df, part, sequence)}
    else:
        top = {}
        write_table(df, part)
    if stop_midway:
        raise RunStopped("staging run stopped before commit")
    previous: list[str] = []
    schema = df.schema.json()
    if mode == "append":
        doc = store.manifest()
        if doc is not None and table in doc["tables"]:
            previous, schema = doc["tables"][table], doc["schemas"].get(table, schema)
            before = doc["high_water"].get(table)
            top = {table: max(before, top[table])} if top and before is not None else {}
    return store.commit({table: previous + [part]}, {"mode": mode}, {table: schema}, high_water=top)


def append_by_name(store: VersionedStore, rows: DataFrame, order: list[str], table: str = "staging",
                   sequence: str = "source_seq", stop_midway: bool = False) -> int:
    """``INSERT INTO table (columns) SELECT ...`` for a stored table: rows are added, nothing is replaced.

    Each value goes to the column of its name, wherever it stands in ``rows``; columns that the table lacks
    are left out, and columns that ``rows`` lack are NULL. A value that doesn't fit its column's type stops the run. ``sequence``
    is numbered on along ``order`` from the highest number in the manifest, so what is stored isn't read again. A run that stops before its
    manifest is written adds nothing, and running it again gives the same numbers.
    """
    from reelhouse.operators.keys import with_dense_id

    doc = store.manifest()
    stored = store.schema(table) or store.read(table).schema
    names = {c.lower(): c for c in rows.columns}
    missing = [f.name for f in stored if not f.nullable and f.name.lower() not in names and f.name != sequence]
    if missing:
        raise ValueError(f"{table} requires the columns {', '.join(missing)}")
    top = doc["high_water"].get(table)
    if top is None:
        top = store.read(table).agg(F.coalesce(F.max(sequence), F.lit(-1))).first()[0]
    held = [(F.col(f"`{names[f.name.lower()]}`") if f.name.lower() in names else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in stored if f.name != sequence]
    keys = [F.col(c).alias(f"_order_{i}") for i, c in enumerate(order)]
    numbered = with_dense_id(rows.select(*held, *keys), sequence, [f"_order_{i}" for i in range(len(keys))], start=top + 1)
    part = f"{store.new_run_dir()}/{table}"
    reached = write_numbered(numbered.select(*stored.names), part, sequence)
    if stop_midway:
        raise RunStopped("append stopped before commit")
    return store.commit({**doc["tables"], table: doc["tables"][table] + [part]}, {"job": "append_by_name"},
                        doc["schemas"], doc["views"], {**doc["high_water"], table: max(top, reached)})


def publish(store: VersionedStore, tables: dict[str, DataFrame], checks=None,
            stop_after: int | None = None, meta: dict | None = None, keep_others: bool = False,
            views: dict[str, str] | None = None, run: str | None = None, in_place: tuple[str, ...] = ()) -> int:
    """Publish every table of a load together, or not at all.

    Each table is written to the run's own folder; ``checks`` gets the tables
    read back and returns the names of failed blocking rules. Only when all
    tables are written and no rule failed is the manifest created. ``stop_after``
    stops the run after that many tables, as an interruption would. With
    ``keep_others`` the new version also holds the current version's other tables, from the folders they are in, and its views.
    ``views`` holds the SQL of named views over the tables. Tables named in ``in_place`` are in the folder ``run``, made by
    ``new_run_dir``, already and aren't written again.
    """
    run = run or store.new_run_dir()
    written: dict[str, list[str]] = {}
    for i, (name, df) in enumerate(tables.items()):
        if stop_after is not None and i >= stop_after:
            raise RunStopped(f"publish stopped after {i} tables")
        path = f"{run}/{name}"
        written[name] = [path if name in in_place else write_table(df, path)]
    if checks is not None:
        read_back = {name: store.spark.read.parquet(*paths) for name, paths in written.items()}
        failures = list(checks(read_back))
        if failures:
            raise PublishRejected("blocking checks failed: " + ", ".join(failures), failures)
    others = (store.manifest() if keep_others else None) or {}
    schemas = {name: df.schema.json() for name, df in tables.items()}
    return store.commit({**others.get("tables", {}), **written}, meta, {**others.get("schemas", {}), **schemas},
                        {**others.get("views", {}), **(views or {})},
                        {t: n for t, n in others.get("high_water", {}).items() if t not in written})


def init_warehouse(store: VersionedStore, schemas: dict[str, str], keep: tuple[str, ...] = ()) -> int:
    """Create empty, typed tables: the warehouse before any load, or in place of a star that it holds.

    ``schemas`` declares each table's columns, with NOT NULL for required ones. Of the current version only the tables in ``keep``, such
    as a staged export, stay with their rows. Earlier versions stay readable, and running it again gives the same tables.
    """
    spark, doc = store.spark, store.manifest() or {}
    run, tables, kept = store.new_run_dir(), {}, {}
    for name, declared in schemas.items():
        empty = spark.createDataFrame([], declared)
        tables[name], kept[name] = [write_table(empty, f"{run}/{name}")], empty.schema.json()
    held = [t for t in keep if t in doc.get("tables", {})]
    return store.commit({**{t: doc["tables"][t] for t in held}, **tables}, {"job": "warehouse_init"},
                        {**{t: doc["schemas"][t] for t in held if t in doc["schemas"]}, **kept},
                        high_water={t: n for t, n in doc.get("high_water", {}).items() if t in held})


def append_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` cast to the target's schema and added to it, as one DataFrame; nothing is stored.

    Columns match by name; target columns missing from ``rows`` are NULL.
    """
    aligned = rows.select(*[
        (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target.schema.fields
    ])
    return target.unionByName(aligned)
