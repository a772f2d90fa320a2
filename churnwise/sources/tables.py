"""Named tables per environment, with comments and quality properties.

Each environment (dev, acc, prd) is one session-catalog database whose tables
point at explicit Parquet folders under a shared root. An overwrite writes a
new version folder and then moves the table to it, so a reader sees either the
old or the new table, never a half-written one. Comments and properties are set
again after every write, because a rewrite may drop them. Old version folders
are left in place for the operator's retention policy.

The catalog may end with the session, so every name is also recorded beside the
data; a session that opens the root for the first time takes its tables from there.
"""

from __future__ import annotations

import time
import uuid
import zlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from churnwise.workspace import has_data, is_complete, local_path

RECORD_SCHEMA = ("environment string, name string, location string, comment string, quality string, "
                 "partitioned boolean, recorded_at long")


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def recorded_tables(spark: SparkSession, root: str) -> list[Row]:
    """The latest record of every table written under ``root``, in this session or an earlier one."""
    folder = f"{root.rstrip('/')}/table-records"
    if not has_data(spark, folder):
        return []
    records = spark.read.schema(RECORD_SCHEMA).json(folder)
    latest = records.groupBy("environment", "name").agg(F.max_by(F.struct(*records.columns), "recorded_at").alias("r"))
    return latest.select("r.*").orderBy("environment", "name").collect()


@dataclass
class NewPartitions:
    """The rows that shall make up the given partitions of a partitioned table folder."""

    folder: str
    rows: DataFrame
    by: str
    values: list[int]


def replace_partitions(new: NewPartitions) -> None:
    """Put the new rows in place of the partitions' old ones; a partition without new rows ends up empty."""
    new.rows.hint("rebalance", F.col(new.by)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(new.by).parquet(new.folder)
    filled = {r[0] for r in new.rows.select(new.by).distinct().collect()}
    for value in sorted(set(new.values) - filled):
        new.rows.where(F.lit(False)).drop(new.by).write.mode("overwrite").parquet(f"{new.folder}/{new.by}={value}")


def replace_once(spark: SparkSession, stage: str, change: Callable[[], list[NewPartitions]]) -> None:
    """Replace partitions of several tables exactly once, however often this is tried.

    All new rows are written below ``stage`` before any table changes, so a repeat
    after a failure goes on from there and never reads half-changed tables. Nothing
    else may change the tables until the repeat has succeeded.
    """
    if is_complete(spark, f"{stage}/done"):
        return
    fields = "folder string, staged string, by string, `values` array<long>"
    if not is_complete(spark, f"{stage}/parts"):
        parts = change()
        for i, new in enumerate(parts):
            new.rows.write.mode("overwrite").parquet(f"{stage}/{i}")
        listed = [(new.folder, f"{stage}/{i}", new.by, new.values) for i, new in enumerate(parts)]
        spark.createDataFrame(listed, fields).coalesce(1).write.mode("overwrite").parquet(f"{stage}/parts")
    parts = spark.read.parquet(f"{stage}/parts")
    for r in parts.collect():
        replace_partitions(NewPartitions(r["folder"], spark.read.parquet(r["staged"]), r["by"], r["values"]))
    parts.write.mode("overwrite").parquet(f"{stage}/done")


@dataclass
class TableStore:
    spark: SparkSession
    root: str
    environment: str = "prd"

    @property
    def database(self) -> str:
        """One per environment and storage root, so that roots share no tables."""
        return f"churn_{self.environment}_{zlib.crc32(self.root.rstrip('/').encode()):08x}"

    def __post_init__(self) -> None:
        if self.spark.catalog.databaseExists(self.database):
            return
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` "
            f"LOCATION {_quote(self.folder('_warehouse'))}"
        )
        for r in recorded_tables(self.spark, self.root):
            if r["environment"] == self.environment:
                self._attach(r["name"], r["location"], r["comment"], r["quality"], r["partitioned"])

    def folder(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{self.environment}/{name}"

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    # --- writing -----------------------------------------------------------
    def overwrite(self, df: DataFrame, name: str, comment: str | None = None,
                  quality: str | None = None) -> DataFrame:
        """Write ``df`` as a new version of table ``name`` and return the table."""
        version = f"{self.folder(name)}/v-{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(version)
        self.register(name, version, comment, quality)
        return self.read(name)

    def register(self, name: str, location: str, comment: str | None = None,
                 quality: str | None = None, partitioned: bool = False) -> None:
        """Point table ``name`` at ``location``, set its comment and property, and record it for later sessions."""
        self._attach(name, location, comment, quality, partitioned)
        self.spark.createDataFrame(
            [(self.environment, name, location, comment, quality, partitioned, time.time_ns())], RECORD_SCHEMA) \
            .coalesce(1).write.mode("append").json(f"{self.root.rstrip('/')}/table-records")

    def _attach(self, name: str, location: str, comment: str | None, quality: str | None, partitioned: bool) -> None:
        fq = self.qualified(name)
        if self.exists(name):
            moved = local_path(self.location(name)) != local_path(location)
            if self.spark.table(fq).schema != self.spark.read.parquet(location).schema or partitioned and moved:
                # Dropping an external table leaves its files in place.
                self.spark.sql(f"DROP TABLE {fq}")
        if not self.exists(name):
            self.spark.sql(f"CREATE TABLE {fq} USING parquet LOCATION {_quote(location)}")
        elif not partitioned:
            self.spark.sql(f"ALTER TABLE {fq} SET LOCATION {_quote(location)}")
        if partitioned:
            self.spark.sql(f"ALTER TABLE {fq} RECOVER PARTITIONS")
        self.spark.sql(f"REFRESH TABLE {fq}")
        self.set_metadata(name, comment, quality)

    def set_metadata(self, name: str, comment: str | None, quality: str | None) -> None:
        fq = self.qualified(name)
        if comment is not None:
            self.spark.sql(f"COMMENT ON TABLE {fq} IS {_quote(comment)}")
        if quality is not None:
            self.spark.sql(f"ALTER TABLE {fq} SET TBLPROPERTIES ('quality' = {_quote(quality)})")

    # --- reading -----------------------------------------------------------
    def location(self, name: str) -> str:
        """Where table ``name`` currently points."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").collect()
        return next(r["data_type"] for r in rows if r["col_name"] == "Location")

    def read(self, name: str) -> DataFrame:
        """The whole table as it is now, looked up by name.

        The name is resolved to the table's current version once, so the
        returned DataFrame keeps reading that version even if a later refresh
        moves the name to a newer one.
        """
        return self.spark.read.parquet(self.location(name))

    def metadata(self, name: str) -> tuple[str | None, str | None]:
        """The table's comment and its ``quality`` property."""
        meta = self.spark.catalog.getTable(f"{self.database}.{name}")
        props = {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()}
        return meta.description, props.get("quality")


def open_stored_tables(spark: SparkSession, root: str) -> DataFrame:
    """Make all tables stored under ``root`` available by name and list them with their row counts.

    Nothing is loaded, rebuilt or changed; names that the session knows already stay as they are.
    """
    found = []
    for r in recorded_tables(spark, root):
        store = TableStore(spark, root, r["environment"])
        found.append((store.environment, r["name"], store.metadata(r["name"])[1],
                      spark.table(store.qualified(r["name"])).count()))
    return spark.createDataFrame(found, "environment string, table_name string, quality string, row_count bigint")
