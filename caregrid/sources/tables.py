"""Warehouse tables: where each layer's tables live and how they are written.

Tables are Parquet folders under one warehouse root, on any Hadoop-compatible
store shared by the cluster::

    <root>/bronze/brz_patients/_batch_id=batch_001/part-*.parquet   (append-only)
    <root>/silver/slv_patients/v-000003/part-*.parquet              (versioned)
    <root>/silver/slv_patients/v-000003/_SUCCESS                    (committed)
    <root>/silver/slv_conditions/a-000004.b7c1.../part-*.parquet    (rows added to the version before)

Bronze tables only grow: each load appends its rows under the partition of its
delivery, and a reload of one delivery replaces exactly that partition.

Every other table is replaced as a whole. A replacement writes a new version
folder; Spark marks it ``_SUCCESS`` when the write job commits, and the current
version is the highest committed one. Readers therefore see either the old or
the new table, never a half-written one, and a job may replace a table that
it also reads (an upsert reads the current version and writes the next one).
Nothing is deleted or rewritten in place: old versions are kept. Rows can also be
added to a version in folders of their own. A write may carry a label, such as the
delivery it takes in: a job that runs again after a stop sees by it what is done.

Each table is also registered in Spark's catalog as ``<prefix>_<layer>.<table>``
so that users can query it with SQL.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from caregrid.sources import paths as P

LAYERS = ("bronze", "silver", "gold", "analytics")
_COMMITTED = "_SUCCESS"
_VERSION, _ADDITION = "v-", "a-"
#: Tables hold many ids and hashes in text form, which this packs into about two thirds of the default codec's size.
CODEC = "zstd"
_FOLDER = re.compile(r"[va]-\d{6}(\.[0-9a-f]{16})?")
#: Additions to one version after which the next one writes the table anew, so that readers open few folders.
MOST_ADDITIONS = 30


def _suffix(label: str | None) -> str:
    return "" if label is None else f".{hashlib.sha256(label.encode()).hexdigest()[:16]}"


class Warehouse:
    """The tables of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "caregrid", register: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self.register = register
        # A written version never changes, so the DataFrame reading it can be reused.
        self._opened: dict[str, DataFrame] = {}

    # -- naming ---------------------------------------------------------------

    def namespace(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    def qualified(self, layer: str, name: str) -> str:
        return f"{self.namespace(layer)}.{name}"

    def table_path(self, layer: str, name: str) -> str:
        return P.join_path(self.root, layer, name)

    def create_namespaces(self, layers: Sequence[str] = LAYERS) -> None:
        """Create the catalog database of each layer (a no-op when it exists)."""
        for layer in layers:
            location = P.join_path(self.root, layer)
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self.namespace(layer)}` LOCATION '{location}'"
            )

    # -- append-only, partitioned tables --------------------------------------

    def append(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str]) -> None:
        """Append rows; the table is created on first use."""
        path = self.table_path(layer, name)
        df.write.mode("append").partitionBy(*partition_by).parquet(path, compression=CODEC)
        self._register_partitioned(layer, name, path)

    def replace_partitions(
        self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str]
    ) -> None:
        """Replace exactly the partitions that ``df`` has rows for; others stay."""
        path = self.table_path(layer, name)
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(path, compression=CODEC)
        )
        self._register_partitioned(layer, name, path)

    def read_partitioned(self, layer: str, name: str, schema: T.StructType) -> DataFrame:
        """Rows of an append-only table in ``schema``'s column order (empty if absent)."""
        path = self.table_path(layer, name)
        if not P.exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).parquet(path)
        return df.select(*[f"`{f.name}`" for f in schema.fields])

    # -- versioned, replaced tables --------------------------------------------

    def _folders(self, layer: str, name: str) -> list[str]:
        """All version and addition folders, oldest first."""
        found = [n for n, is_dir in P.list_dir(self.spark, self.table_path(layer, name)) if is_dir and _FOLDER.fullmatch(n)]
        return sorted(found, key=lambda n: n[2:8])

    def current_folders(self, layer: str, name: str) -> list[str]:
        """The newest version whose write job committed, and all committed additions to it."""
        base, found = self.table_path(layer, name), []
        for folder in reversed(self._folders(layer, name)):
            if P.exists(self.spark, P.join_path(base, folder, _COMMITTED)):
                found.insert(0, folder)
                if folder.startswith(_VERSION):
                    return found
        return []

    def current_version(self, layer: str, name: str) -> str | None:
        """Highest version folder whose write job committed."""
        return next(iter(self.current_folders(layer, name)), None)

    def has_label(self, layer: str, name: str, label: str) -> bool:
        """Whether the latest write of a table was made under ``label``."""
        return any(f.endswith(_suffix(label)) for f in self.current_folders(layer, name)[-1:])

    def exists(self, layer: str, name: str) -> bool:
        return bool(self.current_folders(layer, name)) or P.exists(self.spark, self.table_path(layer, name))

    def _write(self, df: DataFrame, layer: str, name: str, kind: str, label: str | None) -> None:
        taken = self._folders(layer, name)
        number = int(taken[-1][2:8]) + 1 if taken else 1
        path = P.join_path(self.table_path(layer, name), f"{kind}{number:06d}{_suffix(label)}")
        df.write.mode("errorifexists").parquet(path, compression=CODEC)
        self._register_version(layer, name)

    def overwrite(self, df: DataFrame, layer: str, name: str, label: str | None = None) -> None:
        """Replace a table's data and schema with ``df`` (as a new version)."""
        self._write(df, layer, name, _VERSION, label)

    def add(self, df: DataFrame, layer: str, name: str, label: str | None = None) -> None:
        """Add rows to a replaced table, without touching those it has; a table of many additions is first written anew."""
        if len(self.current_folders(layer, name)) > MOST_ADDITIONS:
            self.overwrite(self.read(layer, name), layer, name)
        self._write(df, layer, name, _ADDITION, label)

    def materialize_query(self, sql: str, layer: str, name: str) -> DataFrame:
        """Store the result of a Spark SQL query as a table, replacing data and schema; return it."""
        self.overwrite(self.spark.sql(sql), layer, name)
        return self.read(layer, name)

    def read(self, layer: str, name: str) -> DataFrame:
        """Current version of a replaced table, with what was added to it."""
        folders = self.current_folders(layer, name)
        if not folders:
            raise FileNotFoundError(f"table {layer}.{name} has not been written under {self.root}")
        return self._open([P.join_path(self.table_path(layer, name), f) for f in folders])

    def read_latest_addition(self, layer: str, name: str) -> DataFrame:
        """The rows that the latest write of a table brought."""
        return self._open([P.join_path(self.table_path(layer, name), self.current_folders(layer, name)[-1])])

    def _open(self, paths: list[str]) -> DataFrame:
        key = "\n".join(paths)
        if key not in self._opened:
            self._opened[key] = self.spark.read.parquet(*paths)
        return self._opened[key]

    # -- catalog ----------------------------------------------------------------

    def _register_version(self, layer: str, name: str) -> None:
        if not self.register:
            return
        self.create_namespaces([layer])
        table = self.qualified(layer, name)
        if self.spark.catalog.tableExists(table):
            kind = "VIEW" if self.spark.catalog.getTable(table).tableType == "VIEW" else "TABLE"
            self.spark.sql(f"DROP {kind} {table}")
        paths = [P.join_path(self.table_path(layer, name), f) for f in self.current_folders(layer, name)]
        if len(paths) == 1:
            self.spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{paths[0]}'")
        else:
            self.spark.sql(f"CREATE VIEW {table} AS " + " UNION ALL ".join(f"SELECT * FROM parquet.`{p}`" for p in paths))

    def _register_partitioned(self, layer: str, name: str, path: str) -> None:
        if not self.register:
            return
        self.create_namespaces([layer])
        table = self.qualified(layer, name)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{path}'")
        self.spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        self.spark.catalog.refreshTable(table)
