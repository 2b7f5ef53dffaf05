"""The warehouse: tables as Parquet folders under one shared root.

A table may start from a seed location, the state it had before this
warehouse took it over; seeds are only ever read. There are two kinds of
table:

* Append tables (``raw_orders``, ``load_log``, ``quarantine``) are the seed
  plus every batch appended under ``root/<name>``. Each append is one Spark
  write job, so it commits whole or not at all. Order lines are kept in one
  folder per load (``load_batch=<label>``): a landed file's folder is named
  by its batch id and replaced when written again, so a file retried after a
  lost commit record is never stored twice.
* Replaced tables (the fact, the customer history and the marts) have versions.
  A new version is written to a folder of its own, which nothing reads yet.
  Publishing adds one small record, the new state, that names the folders of
  every table. A run that stops anywhere leaves the old state or the new one,
  and several tables can be published together. The daily fact is laid out in
  month folders; a run that only changes recent days writes only their months,
  and the new state takes the other folders over.

Versions that a warehouse object published itself are removed once neither
the current nor the previous state names them. Those of earlier processes stay.

One writer at a time is assumed.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.operators.incremental import align_to_schema
from ordermill.schema import FACT_SCHEMA, ORDER_SCHEMA

APPEND_TABLES = ("raw_orders", "load_log", "quarantine", "quarantined_files", "file_report", "run_status", "enriched_lines", "enriched_loads", "faulty_rows", "recovered_files")

# Folder-per-month layout of the daily fact.
FACT_PARTITION = "sales_month"

# Folder-per-load layout of the order lines.
LOAD_FOLDER = "load_batch"
FOLDER_TABLES = ("raw_orders", "enriched_lines", "faulty_rows")

LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("run_id", T.StringType(), True),
        T.StructField("committed_at", T.TimestampNTZType(), True),
    ]
)

FILE_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("source_rows", T.LongType(), True),
        T.StructField("validated_rows", T.LongType(), True),
        T.StructField("loaded_rows", T.LongType(), True),
        T.StructField("outcome", T.StringType(), True),
        T.StructField("run_id", T.StringType(), True),
    ]
)

# Loads that are written but no part of their table yet.
INCOMING = "_incoming"

# One record per state: the folders of each replaced table, below the root.
STATES = "_states"
STATES_SCHEMA = "number bigint, tables map<string, array<string>>"

# Replaced tables in folders per month, which may hold no file at all.
PARTITIONED_SCHEMAS = {"fct_daily_sales": FACT_SCHEMA}

DECLARED_SCHEMAS = {"raw_orders": ORDER_SCHEMA, "load_log": LOAD_LOG_SCHEMA, "file_report": FILE_REPORT_SCHEMA}


def read_parquet_or_none(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """Read a Parquet location, or None when the path does not exist. An empty
    partitioned write leaves no data file: that reads as no rows of ``schema``, or
    as None without one."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        text = str(e)
        if "UNABLE_TO_INFER_SCHEMA" in text:
            return spark.createDataFrame([], schema) if schema else None
        if "PATH_NOT_FOUND" in text or "Path does not exist" in text:
            return None
        raise


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """The session's checkpoint folder; ``fallback`` (a shared folder) is set
    only when the session names none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or fallback)
    return sc.getCheckpointDir()


def remove_folder(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


class Warehouse:
    """Tables under ``root``, optionally seeded from read-only locations."""

    def __init__(self, spark: SparkSession, root: str, seeds: Mapping[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seeds = dict(seeds or {})
        self._published: set[str] = set()
        self._created: set[str] = set()
        ensure_checkpoint_dir(spark, f"{self.root}/_checkpoints")

    @cached_property
    def _hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _states(self) -> list[dict[str, list[str]]]:
        """Folders of each replaced table in the last two states, latest first."""
        states = read_parquet_or_none(self.spark, f"{self.root}/{STATES}")
        if states is None:
            return []
        return [r["tables"] for r in states.orderBy(F.desc("number")).limit(2).collect()]

    def read_version(self, name: str, folders: Sequence[str]) -> DataFrame:
        """The rows of a written version, published or not."""
        if not folders:
            return self.spark.createDataFrame([], PARTITIONED_SCHEMAS[name])
        return self.spark.read.parquet(*[f"{self.root}/{f}" for f in folders])

    def _own(self, name: str) -> DataFrame | None:
        if name not in APPEND_TABLES:
            folders = next(iter(self._states()), {}).get(name)
            return None if folders is None else self.read_version(name, folders)
        df = read_parquet_or_none(self.spark, self.path(name))
        return df.drop(LOAD_FOLDER) if df is not None else None

    def _seed(self, name: str) -> DataFrame | None:
        if name not in self.seeds:
            return None
        return read_parquet_or_none(self.spark, self.seeds[name], PARTITIONED_SCHEMAS.get(name))

    def exists(self, name: str) -> bool:
        return self.read(name) is not None

    def read(self, name: str) -> DataFrame | None:
        """Current rows of a table, or None when it does not exist."""
        own = self._own(name)
        if name in APPEND_TABLES:
            seed = self._seed(name)
            if seed is None:
                return own
            if own is None:
                return seed
            return seed.unionByName(own.select(*seed.columns))
        return own if own is not None else self._seed(name)

    def create_if_absent(self, name: str, schema: T.StructType) -> None:
        """Create an empty table of ``schema`` when neither it nor a seed exists.
        Append tables stay once they exist, so each is looked for once."""
        if name in self._created:
            return
        if self.read(name) is None:
            empty = self.spark.createDataFrame([], schema)
            if name in FOLDER_TABLES:
                self.write_load(name, "created", empty)
            else:
                empty.write.mode("append").parquet(self.path(name))
        if name in APPEND_TABLES:
            self._created.add(name)

    def _typed(self, name: str, df: DataFrame) -> DataFrame:
        if name in DECLARED_SCHEMAS:
            return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in DECLARED_SCHEMAS[name].fields])
        current = self.read(name)
        return df.select(*current.columns) if current is not None else df

    def write_load(self, name: str, label: str, df: DataFrame) -> None:
        """Write ``df`` as the table's folder for one load, in one write job,
        replacing that folder if it was written before; other loads stay."""
        self._typed(name, df).write.mode("overwrite").parquet(f"{self.path(name)}/{LOAD_FOLDER}={label}")

    def prepare_loads(self, name: str, df: DataFrame) -> str:
        """Write the rows of many loads, told by their ``load_batch``, in one job and
        return the folder that holds them. They are no part of the table yet. Every task
        writes a file for each load it meets, so rows of a load should lie together."""
        folder = f"{self.root}/{INCOMING}/{name}-{uuid.uuid4().hex}"
        df.write.partitionBy(LOAD_FOLDER).parquet(folder)
        return folder

    def commit_load(self, name: str, label: str, prepared: str, rows: Callable[[], DataFrame]) -> None:
        """Make one load of a prepared folder part of the table, by one rename. If the
        table has a folder of that load already, or the load has no rows, ``rows()``, which
        are those of the load, are written instead."""
        source, target = (self._hadoop_path(f"{p}/{LOAD_FOLDER}={label}") for p in (prepared, self.path(name)))
        files = target.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if files.exists(target) or not files.exists(source):
            self.write_load(name, label, rows())
            return
        files.mkdirs(target.getParent())
        if not files.rename(source, target):
            raise RuntimeError(f"{source} could not be moved to {target}")

    def prepare_records(self, name: str, records: DataFrame) -> str:
        """Write single rows, each with a ``load_batch`` of its own, in one job and return
        the folder that holds them. They are no part of the table yet."""
        folder = f"{self.root}/{INCOMING}/{name}-{uuid.uuid4().hex}"
        records.write.partitionBy(LOAD_FOLDER).parquet(folder)
        return folder

    def commit_record(self, name: str, label: str, prepared: str) -> None:
        """Make one row of a prepared folder part of the table, by one rename."""
        source, table = self._hadoop_path(f"{prepared}/{LOAD_FOLDER}={label}"), self._hadoop_path(self.path(name))
        files = table.getFileSystem(self.spark._jsc.hadoopConfiguration())
        files.mkdirs(table)
        written = files.listStatus(source)[0].getPath()
        # Files of one job share their names, so the label tells them apart.
        target = self._hadoop_path(f"{self.path(name)}/{label}-{written.getName()}")
        if not files.rename(written, target):
            raise RuntimeError(f"{written} could not be moved to {target}")

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` in one write job; existing rows are never touched.
        Rows of a table with a declared schema are cast to it; others take
        the column order of the stored rows."""
        if name in FOLDER_TABLES:
            self.write_load(name, f"append-{uuid.uuid4().hex}", df)
        else:
            self._typed(name, df).write.mode("append").parquet(self.path(name))

    def loads(self, name: str) -> DataFrame:
        """Rows appended to a table, with the ``load_batch`` that each came with; seed rows have none."""
        return self.spark.read.parquet(self.path(name)).withColumn(LOAD_FOLDER, F.col(LOAD_FOLDER).cast("string"))

    def sync_columns(self, name: str, schema: T.StructType) -> list[str]:
        """Rewrite a stored table whose columns or types are not those of
        ``schema``: new columns are NULL, others are dropped, types are cast, all
        rows stay. Returns what was changed; nothing is written if nothing is."""
        stored = self.read(name)
        if stored is None:
            return []
        have, want = ({f.name: f.dataType.simpleString() for f in s.fields} for s in (stored.schema, schema))
        changes = [f"added {c}" for c in want if c not in have] + [f"dropped {c}" for c in have if c not in want]
        changes += [f"changed {c} from {have[c]} to {want[c]}" for c in want if c in have and have[c] != want[c]]
        if changes:
            self.replace(name, align_to_schema(stored, schema))
        return changes

    def replace(self, name: str, df: DataFrame, rewrite_only: Column | None = None) -> DataFrame:
        """Make ``df`` the table's content and return it as read back."""
        self.publish({name: self.write_version(name, df, rewrite_only)})
        return self.read(name)

    def write_version(self, name: str, df: DataFrame, rewrite_only: Column | None = None) -> list[str]:
        """Write ``df`` as a new version that nothing reads before it is
        published; returns its folders.

        With ``rewrite_only``, a filter that holds for all rows of every month
        that may have changed, only those months of the daily fact are written;
        folders of the other months are taken over from the current state."""
        folder = f"{name}/{uuid.uuid4().hex}"
        if name not in PARTITIONED_SCHEMAS:
            df.write.parquet(f"{self.root}/{folder}")
            return [folder]
        current = next(iter(self._states()), {}).get(name)
        kept: list[str] = []
        if rewrite_only is not None and current is not None:
            changed = self.read_version(name, current).where(rewrite_only).select(_month()).distinct().collect()
            gone = {f"{FACT_PARTITION}={r[0]}" for r in changed}
            kept, df = [f for f in current if f.rsplit("/", 1)[1] not in gone], df.where(rewrite_only)
        df.withColumn(FACT_PARTITION, _month()).write.partitionBy(FACT_PARTITION).parquet(f"{self.root}/{folder}")
        written = read_parquet_or_none(self.spark, f"{self.root}/{folder}", PARTITIONED_SCHEMAS[name]).inputFiles()
        return kept + sorted({f"{folder}/{f.rsplit('/', 2)[1]}" for f in written})

    def publish(self, versions: Mapping[str, Sequence[str]]) -> None:
        """Make written versions the content of their tables, all at once."""
        states = self._states()
        self._add_state({**(states[0] if states else {}), **{name: list(folders) for name, folders in versions.items()}}, states)
        self._published |= {f"{name}/{f.split('/')[1]}" for name, folders in versions.items() for f in folders}

    def restore(self) -> None:
        """Go back to the tables before the last publication. A table that did
        not exist then is as it was: absent, or as its seed."""
        states = self._states()
        if states:
            self._add_state(states[1] if len(states) > 1 else {}, states)

    def _add_state(self, tables: dict[str, list[str]], before: list[dict[str, list[str]]]) -> None:
        number = read_parquet_or_none(self.spark, f"{self.root}/{STATES}").agg(F.max("number")).first()[0] + 1 if before else 1
        # One row in one file: it is there as a whole or not at all.
        self.spark.createDataFrame([(number, tables)], STATES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/{STATES}")
        named = {"/".join(f.split("/")[:2]) for state in (tables, *before[:1]) for folders in state.values() for f in folders}
        for folder in self._published - named:
            remove_folder(self.spark, f"{self.root}/{folder}")
        self._published &= named

    @property
    def database(self) -> str:
        """Catalog database of this warehouse's table entries, named after its root."""
        return "ordermill_" + hashlib.md5(self.root.encode("utf-8")).hexdigest()[:12]

    def describe(self, name: str, table_comment: str, column_comments: Mapping[str, str]) -> str:
        """Enter the table's current version, with its table and column
        descriptions, in this warehouse's own catalog database, and return the
        qualified name. The entry is a view of the version's folders."""
        folders = next(iter(self._states()), {}).get(name)
        sources = [f"{self.root}/{f}" for f in folders] if folders else [self.seeds[name]] if name in self.seeds else []
        fields = self.read(name).schema.fields
        columns = [f"`{f.name}`" if sources else f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in fields]
        return self.publish_view(name, sources, columns, table_comment, column_comments)

    def publish_view(self, view: str, sources: Sequence[str], columns: Sequence[str], comment: str, column_comments: Mapping[str, str]) -> str:
        """Create or replace a lasting view of the rows in all ``sources``,
        Parquet folders that are listed anew each time the view is read.
        ``columns`` are names or SQL expressions ending in ``AS name``."""
        names = [c.rsplit(" AS ", 1)[-1].strip("`") for c in columns]
        described = ", ".join(f"`{n}` COMMENT '{_quote(column_comments.get(n, ''))}'" for n in names)
        chosen = ", ".join(columns)
        rows = " UNION ALL ".join(f"SELECT {chosen} FROM parquet.`{s}`" for s in sources) or f"SELECT {chosen} WHERE false"
        qualified = f"`{self.database}`.`{view}`"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        self.spark.sql(f"CREATE OR REPLACE VIEW {qualified} ({described}) COMMENT '{_quote(comment)}' AS {rows}")
        return qualified


def _month() -> Column:
    """Month folder of a day; days without a date have a folder of their own."""
    return F.coalesce(F.date_format("sales_date", "yyyy-MM"), F.lit("none")).alias(FACT_PARTITION)


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")



class ValueTooLong(RuntimeError):
    """A text value does not fit its declared column length."""


def bulk_append(warehouse: Warehouse, batch: DataFrame, table: str = "raw_orders") -> DataFrame:
    """Append ``batch`` to ``table`` in one write job, creating the table with
    the declared types if absent, and return the table read back.

    Values are cast to the declared types, and text over a column's declared
    length raises inside the write job, so a bad batch fails the job and no
    file of it is committed: the table stays as it was. Existing rows are
    never removed or merged."""
    from ordermill.schema import ORDER_TYPES, TEXT_LIMITS

    warehouse.create_if_absent(table, ORDER_SCHEMA)
    cols = []
    for f in ORDER_SCHEMA.fields:
        c = F.col(f.name).cast(ORDER_TYPES[f.name])
        if f.name in TEXT_LIMITS:
            limit = TEXT_LIMITS[f.name]
            c = F.when(F.char_length(c) > limit, F.raise_error(F.lit(f"value too long for {f.name} (limit {limit})")).cast("string")).otherwise(c)
        cols.append(c.alias(f.name))
    warehouse.append(table, batch.select(*cols))
    return warehouse.read(table)
