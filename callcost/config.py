"""Where tables and working files live.

Tables are grouped in one database per layer (raw, silver, gold). Working files such as stream
checkpoints, landing folders and CSV exports go under the shared folder the cluster names in
``spark.checkpoint.dir``, never under a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def scratch_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, without a trailing slash.

    Raises when the session names none: on a cluster it must point at shared storage, so a
    silent local default would lose work when an executor or the driver host goes away.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    context_dir = jdir.get() if jdir.isDefined() else None
    if not root:
        root = context_dir
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; point it at a folder shared by all executors"
        )
    if context_dir is None:
        # DataFrame.checkpoint() writes under the context's folder; keep it on shared storage.
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder."""
    return "/".join([scratch_root(spark), *parts])


def files_under(spark: SparkSession, folder: str) -> list:
    """Status of every file and folder directly under ``folder``; none when it does not exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return list(fs.listStatus(path)) if fs.exists(path) else []


def has_stream_log(spark: SparkSession, folder: str) -> bool:
    """True when a stream's commit log says which files of a table count."""
    return any(f.getPath().getName() == "_spark_metadata" for f in files_under(spark, folder))


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Layers:
    """Database names of the three layers and the storage format of their tables.

    ``location`` is an optional folder under which the databases are created; when it is None
    the session's warehouse decides.
    """

    raw: str = "raw"
    silver: str = "silver"
    gold: str = "gold"
    fmt: str = "parquet"
    location: str | None = None

    @staticmethod
    def isolated(spark: SparkSession, prefix: str = "run") -> "Layers":
        """Fresh databases with unique names under the shared folder, for one self-contained run."""
        tag = unique_name(prefix)
        layers = Layers(
            raw=f"{tag}_raw",
            silver=f"{tag}_silver",
            gold=f"{tag}_gold",
            location=scratch_path(spark, "warehouse", tag),
        )
        layers.create(spark)
        return layers

    @staticmethod
    def named(prefix: str = "", location: str | None = None, fmt: str = "parquet") -> "Layers":
        """Lasting databases ``<prefix>raw``, ``<prefix>silver`` and ``<prefix>gold``."""
        return Layers(f"{prefix}raw", f"{prefix}silver", f"{prefix}gold", fmt, location and location.rstrip("/"))

    def create(self, spark: SparkSession) -> None:
        """Create the three databases when they are missing.

        With a ``location``, tables that an earlier session wrote there are found again, so lasting
        tables need no metastore that outlives the session.
        """
        for db in (self.raw, self.silver, self.gold):
            if self.location:
                folder = f"{self.location}/{db}.db"
                spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{folder}'")
                self._find_tables(spark, db, folder)
            else:
                spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")

    def _find_tables(self, spark: SparkSession, db: str, folder: str) -> None:
        for status in files_under(spark, folder):
            name = f"{db}.{status.getPath().getName()}"
            if status.isDirectory() and not spark.catalog.tableExists(name):
                spark.catalog.createTable(name, path=status.getPath().toString(), source=self.fmt)
                if any(c.isPartition for c in spark.catalog.listColumns(name)):
                    spark.catalog.recoverPartitions(name)

    # Table names of the pipeline, one per layer table.
    @property
    def raw_webhooks(self) -> str:
        return f"{self.raw}.raw_webhooks"

    @property
    def erased_webhooks(self) -> str:
        """Files whose rows were erased and must not land again."""
        return f"{self.raw_webhooks}_erased"

    @property
    def raw_campaign_data(self) -> str:
        return f"{self.raw}.raw_campaign_data"

    @property
    def webhook_flat(self) -> str:
        return f"{self.silver}.webhook_flat"

    @property
    def campaign_spend_flat(self) -> str:
        return f"{self.silver}.campaign_spend_flat"

    @property
    def daily_calls_by_source(self) -> str:
        return f"{self.gold}.daily_calls_by_source"

    @property
    def cost_per_booking_by_channel(self) -> str:
        return f"{self.gold}.cost_per_booking_by_channel"

    @property
    def raw_webhooks_archive(self) -> str:
        """Landed webhook files packed by day."""
        return f"{self.raw}.raw_webhooks_archive"

    @property
    def published_cost_reports(self) -> str:
        """The cost report as it was at each point-in-time refresh."""
        return f"{self.gold}.published_cost_reports"

    def all_tables(self) -> list[str]:
        return [
            self.raw_webhooks,
            self.raw_campaign_data,
            self.webhook_flat,
            self.campaign_spend_flat,
            self.daily_calls_by_source,
            self.cost_per_booking_by_channel,
        ]

    def table(self, layer: str, name: str) -> str:
        return f"{getattr(self, layer)}.{name}"
