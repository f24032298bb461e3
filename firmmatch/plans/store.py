"""The import's table store on plain Parquet, in a shared folder.

* Published tables are written once per run to ``tables/<name>/run=<run_id>`` and become visible
  when a row naming that folder is appended to ``catalog``. Readers take the latest committed
  version, so a table is replaced as one unit and a failed run leaves the previous copy in place.
* The load ledger is a published table too, so a reset can empty it with one commit.
* Landed rows and stored verdicts are kept by list: the catalog names the folder that holds a list's
  current rows, so writing a list again replaces its rows, and no other file is touched.
* The audit log and the run history are append-only.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, functions as F
from pyspark.sql.types import StructType

from firmmatch.plans.materialize import shared_folder
from firmmatch.schemas import BUILD_AUDIT, LOAD_LEDGER, RUN_HISTORY, StringType, StructField, TimestampType

CATALOG = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("path", StringType(), False),
        StructField("run_id", StringType(), False),
        StructField("committed_at", TimestampType(), False),
    ]
)


@dataclass(frozen=True)
class Run:
    """One build: its id, start time (the timestamp on every row it publishes) and invocation id."""

    run_id: str
    started_at: datetime
    invocation_id: str

    @classmethod
    def start(cls) -> "Run":
        now = datetime.now(timezone.utc)
        return cls(f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}", now, str(uuid.uuid4()))

    @property
    def number(self) -> int:
        """A long that grows with the start time, for run_history.run_id."""
        return int(self.started_at.timestamp() * 1_000_000)

    def stamp(self) -> F.Column:
        return F.lit(self.started_at).cast("timestamp")


class Store:
    """Versioned tables, ledger, landing, audit and run history under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        #: Rows of each table this object last wrote, counted while they were written.
        self.rows_written: dict[str, int] = {}

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "store") -> "Store":
        """A new, empty store in the shared checkpoint folder."""
        return cls(spark, f"{shared_folder(spark)}/firmmatch-{label}-{uuid.uuid4().hex}")

    # -- versioned tables ----------------------------------------------------------------------

    def write(self, name: str, df: DataFrame, run: Run) -> DataFrame:
        """Write a version of ``name`` (not yet visible) and return it read back."""
        path = f"{self.root}/tables/{name}/run={run.run_id}"
        counted = Observation()
        df.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("compression", "zstd").parquet(path)
        self.rows_written[name] = counted.get["rows"]
        return self.spark.read.parquet(path)

    def commit(self, names: list[str], run: Run, parts: list[str] = (), part: str = "") -> None:
        """Make this run's versions of ``names`` the current ones, in one appended catalog file.

        Of each table in ``parts``, this run's version becomes the part called ``part``, beside the
        table's other parts.
        """
        if not names and not parts:
            return
        now = datetime.now(timezone.utc)
        entries = [(n, n) for n in names] + [(f"{n}/{part}", n) for n in parts]
        rows = [(entry, f"{self.root}/tables/{n}/run={run.run_id}", run.run_id, now) for entry, n in entries]
        self.spark.createDataFrame(rows, CATALOG).coalesce(1).write.mode("append").parquet(f"{self.root}/catalog")

    def _catalog(self) -> DataFrame:
        try:
            return self.spark.read.schema(CATALOG).parquet(f"{self.root}/catalog")
        except AnalysisException:
            return self.spark.createDataFrame([], CATALOG)

    def current_path(self, name: str) -> str | None:
        latest = (
            self._catalog().where(F.col("table_name") == name)
            .agg(F.max(F.struct("committed_at", "run_id", "path")).alias("v"))
            .collect()[0]["v"]
        )
        return latest["path"] if latest else None

    def read(self, name: str) -> DataFrame | None:
        """The current version of a published table, or None if it was never published."""
        path = self.current_path(name)
        return self.spark.read.parquet(path) if path else None

    def _current_parts(self, name: str, since: str) -> DataFrame:
        """The newest catalog row of each part of a table, if committed with or after the current version of ``since``."""
        catalog = self._catalog()
        start = catalog.where(F.col("table_name") == since).agg(F.max("committed_at").alias("start"))
        newest = catalog.where(F.startswith("table_name", F.lit(f"{name}/"))).crossJoin(F.broadcast(start)).where(
            F.col("start").isNull() | (F.col("committed_at") >= F.col("start"))
        ).groupBy("table_name").agg(F.max(F.struct("committed_at", "run_id", "path")).alias("v"))
        return newest.select("table_name", "v.*")

    def read_parts(self, name: str, since: str) -> DataFrame | None:
        """The current parts of a table committed with or after the current version of ``since``."""
        paths = [r["path"] for r in self._current_parts(name, since).select("path").distinct().collect()]
        return self.spark.read.parquet(*paths) if paths else None

    def publish(self, name: str, df: DataFrame, run: Run) -> DataFrame:
        """Write and commit in one step; returns the published rows."""
        out = self.write(name, df, run)
        self.commit([name], run)
        return out

    # -- ledger and landing ------------------------------------------------------------------

    def ledger(self) -> DataFrame:
        current = self.read("load_ledger")
        return current if current is not None else self.spark.createDataFrame([], LOAD_LEDGER)

    def put_lists(self, name: str, rows: DataFrame, files: DataFrame | None = None) -> None:
        """Write rows of some lists into table ``name``, replacing all earlier rows of the same lists.

        ``files`` names the lists (``source_file``) where some of them may have no rows.
        """
        run = Run.start()
        rows = self.write(name, rows, run)
        lists = (rows if files is None else files).select("source_file").distinct()
        entries = lists.select(
            F.concat(F.lit(f"{name}/"), "source_file").alias("table_name"), F.lit(f"{self.root}/tables/{name}/run={run.run_id}").alias("path"),
            F.lit(run.run_id).alias("run_id"), F.lit(datetime.now(timezone.utc)).cast("timestamp").alias("committed_at"),
        )
        entries.coalesce(1).write.mode("append").parquet(f"{self.root}/catalog")

    def lists(self, name: str, since: str = "reset") -> DataFrame | None:
        """All lists' rows in table ``name`` since the last reset, of each list those that came last."""
        current = self._current_parts(name, since).select(F.substring("table_name", len(name) + 2, 1 << 30).alias("source_file"), "path", F.col("run_id").alias("run"))
        paths = [r["path"] for r in current.select("path").distinct().collect()]
        if not paths:
            return None
        rows = self.spark.read.option("basePath", f"{self.root}/tables/{name}").parquet(*paths)
        return rows.join(current.select("source_file", "run"), ["source_file", "run"], "left_semi").drop("run")

    def land(self, rows: DataFrame, files: DataFrame | None = None) -> None:
        """Write list rows into the landing table, replacing all earlier rows of the same lists."""
        self.put_lists("landing", rows, files)

    def landing(self, schema: StructType) -> DataFrame:
        """All landed rows since the last reset."""
        rows = self.lists("landing")
        return self.spark.createDataFrame([], schema) if rows is None else rows.select(*schema.fieldNames())

    # -- append-only logs --------------------------------------------------------------------

    def append(self, name: str, df: DataFrame) -> None:
        run = Run.start()
        self.write(name, df, run)
        self.commit([name], run)

    def log(self, name: str, schema: StructType) -> DataFrame:
        """Rows of every committed version of a log."""
        paths = [r["path"] for r in self._catalog().where(F.col("table_name") == name).select("path").distinct().collect()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def audit(self) -> DataFrame:
        return self.log("audit", BUILD_AUDIT)

    def run_history(self) -> DataFrame:
        return self.log("run_history", RUN_HISTORY)
