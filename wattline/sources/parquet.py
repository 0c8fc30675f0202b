"""Typed Parquet reads of the twelve energy tables.

Each table is read with its declared schema, never an inferred one.  Before the
read, the file's own footer schema is compared with the declaration, so a file
with a missing or differently typed column fails loudly instead of being cast
or filled with NULLs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattline.sources.schemas import ALL_TABLES, SCHEMAS, STORED_TABLES


class SchemaMismatch(ValueError):
    """A stored file does not carry the declared columns and types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(name: str, found: StructType, declared: StructType) -> None:
    found_types = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found_types:
            problems.append(f"{field.name}: missing")
        elif found_types[field.name] != field.dataType:
            problems.append(
                f"{field.name}: stored as {found_types[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


# Footer checks already passed, by (path, modification time, size).  Tables are
# always written to new folders, never changed in place, so a file that passed
# once keeps passing while its time and size are unchanged.
_CHECKED: set[tuple[tuple[str, int, int], str]] = set()


def _file_identity(spark: SparkSession, path: str) -> tuple[str, int, int]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    status = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath)
    return path, int(status.getModificationTime()), int(status.getLen())


def _statuses(spark: SparkSession, path: str) -> list:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    if fs.exists(hpath):
        listing = fs.listFiles(hpath, True)
        while listing.hasNext():
            found.append(listing.next())
    return found


def list_files(spark: SparkSession, path: str, ending: str = ".parquet") -> list[str]:
    """The files under a folder, or the file itself, with an ending, in name order."""
    names = (status.getPath().toString() for status in _statuses(spark, path))
    return sorted(name for name in names if name.endswith(ending))


def input_digest(spark: SparkSession, root: str, names: Iterable[str]) -> str:
    """A short name for the files that tables consist of now: their paths, times and sizes.

    Jobs that resume an earlier run find it under this name, so changed tables
    start a new one.
    """
    digest = hashlib.sha256()
    for name in sorted(names):
        files = sorted((f.getPath().toString(), int(f.getModificationTime()), int(f.getLen()))
                       for f in _statuses(spark, table_path(root, name)))
        digest.update(repr((name, files)).encode())
    return digest.hexdigest()[:16]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema after checking the file footer."""
    path = table_path(root, name)
    declared = SCHEMAS[name]
    identity = (_file_identity(spark, path), name)
    if identity not in _CHECKED:
        check_schema(name, spark.read.parquet(path).schema, declared)
        _CHECKED.add(identity)
    # A table split into folders by month has the month as a further column.
    return spark.read.schema(declared).parquet(path).select(*declared.names)


class Tables:
    """An immutable bundle of the energy tables, read lazily on first use.

    Built from a folder (``load_tables``) or from DataFrames (``Tables.of``).
    ``replace`` returns a new bundle, so jobs that change tables never mutate
    the one they were given.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self._spark = spark
        self._root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> Tables:
        return cls(spark, None, frames)

    @property
    def spark(self) -> SparkSession:
        return self._spark

    @property
    def root(self) -> str | None:
        return self._root

    @property
    def used_eids(self) -> DataFrame:
        """The ids of all events, those combined into others included: (eid)."""
        eids = self["device_events"].select("eid")
        archived = self._frames.get("archived_eids")
        return eids if archived is None else eids.unionByName(archived)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in SCHEMAS:
                raise KeyError(name)
            if self._root is None:
                self._frames[name] = self._spark.createDataFrame([], SCHEMAS[name])
            else:
                self._frames[name] = read_table(self._spark, self._root, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as exc:
            raise AttributeError(name) from exc

    def replace(self, **frames: DataFrame) -> Tables:
        merged = {**self._frames, **frames}
        return Tables(self._spark, self._root, merged)

    def names(self) -> tuple[str, ...]:
        return ALL_TABLES


def load_tables(spark: SparkSession, root: str, names: Iterable[str] | None = None) -> Tables:
    """Open the tables under ``root``; ``names`` are read and checked eagerly."""
    tables = Tables(spark, root)
    for name in names or ():
        tables[name]
    return tables


def table_counts(tables: Tables, names: Iterable[str] = ALL_TABLES) -> DataFrame:
    """Row count per table, repeats included: (table_name, row_count).

    The counts of all tables are computed in one job: each table contributes a
    partial count per partition and the union is summed once.
    """
    parts = [
        tables[name].select(F.lit(name).alias("table_name"))
        for name in names
    ]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    counted = union.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))
    names_df = tables.spark.createDataFrame([(n,) for n in names], "table_name string")
    return (names_df.join(counted, "table_name", "left")
            .select("table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))


def load_table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Read all twelve tables with their declared schemas and count their rows."""
    return table_counts(load_tables(spark, root, ALL_TABLES))


__all__ = [
    "STORED_TABLES",
    "SchemaMismatch",
    "Tables",
    "check_schema",
    "input_digest",
    "list_files",
    "load_table_counts",
    "load_tables",
    "read_table",
    "table_counts",
    "table_path",
]
