"""Loading delivered observation lines into the fact tables.

``load_observation_files`` is a full, idempotent load: the latest received
line of every station-day wins, the hourly and daily tables are written
partitioned by year, and bad lines go to a quarantine table with their reason.

``IncrementalLoad`` loads the same lines file batch by file batch with a
ledger of finished files.  Each batch stages its checked lines in a fresh
folder and only then appends its ledger rows, which name that folder; the
fact tables are the winners over all staged batches in the ledger.  A stop at
any point loses nothing (unfinished batches are redone on restart) and
duplicates nothing (winners are chosen by a maximum, which ignores repeats).

``merge_resent`` upserts delivered station-days into tables loaded earlier:
every loaded row of a delivered station-day is replaced by the line's rows.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.dealing import dealt, never_broadcast, tasks_for
from pluvio.operators import ingest
from pluvio.plans import storage
from pluvio.session import stage_table
from pluvio.sources import files

DAILY_FACT_COLUMNS = [
    "station", "read_date", "state_code", "units", "amount",
    "flag1", "flag2", "period", "hours",
]
MERGED_DAILY_COLUMNS = [
    "station", "read_date", "state_code", "units", "amount",
    "flag1", "flag2", "period", "source",
]
K = ["station", "read_date"]
_DAILY_SCHEMA = (
    "station string, read_date date, state_code string, units string, amount int, flag1 string, "
    "flag2 string, period string, hours int, year int"
)
_HOURLY_SCHEMA = (
    "station string, state_code string, units string, read_date date, read_hour int, amount int, "
    "flag1 string, flag2 string, period string, year int"
)


def load_observation_files(lines: DataFrame, out_dir: str) -> dict[str, str]:
    """Parse, validate and load ``lines`` into ``out_dir``; return table paths.

    Tables: ``daily`` and ``hourly`` (partitioned by year) and ``rejects``.
    Running it again over the same lines rewrites the same partitions.
    """
    paths = {name: f"{out_dir}/{name}" for name in ("daily", "hourly", "rejects")}
    # Every line is checked once: the checked lines feed the quarantine and
    # the winners, and the winners feed both fact tables.  Both are kept in
    # memory, spilling to disk; a lost block is recomputed from lineage.
    checked = ingest.checked_lines(ingest.scan_lines(lines, dedupe=False, tasks=tasks_for(lines))).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    storage.write_table(ingest.rejects_from_checked(checked), paths["rejects"], cluster_by=ingest.LINE_KEY)
    try:
        _write_winners(ingest.winning_lines(checked), paths)
    finally:
        checked.unpersist()
    return paths


def _write_winners(winners: DataFrame, paths: dict[str, str]) -> None:
    """Write the fact tables of winning lines that lie dealt out by station in few tasks."""
    winners = winners.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        daily, hourly = ingest.fact_tables(winners)
        storage.write_table(storage.with_year(daily), paths["daily"], "year", K, in_place=True)
        storage.write_table(storage.with_year(hourly), paths["hourly"], "year", [*K, "read_hour"], in_place=True)
    finally:
        winners.unpersist()


def load_text_files(
    spark: SparkSession, folder: str, out_dir: str, landings: DataFrame | None = None
) -> dict[str, str]:
    """``load_observation_files`` over the delivered ``.txt`` and ``.dat`` files of a folder.

    ``landings`` (``file_name``, ``received_at``) tells when each file landed.
    """
    return load_observation_files(files.read_text_files(spark, folder, landings=landings), out_dir)


def read_daily(spark: SparkSession, path: str) -> DataFrame:
    """The loaded daily table; a load without valid lines gives an empty one."""
    return spark.read.schema(_DAILY_SCHEMA).parquet(path).select(*DAILY_FACT_COLUMNS)


def read_hourly(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_HOURLY_SCHEMA).parquet(path).select(*ingest.HOURLY_COLUMNS)


# ---------------------------------------------------------------- strict


class LoadStopped(RuntimeError):
    """A strict load met a malformed line; the log at ``log_path`` tells which."""

    def __init__(self, file_name: str, line_no: int, reason: str, log_path: str):
        super().__init__(f"{file_name}, line {line_no}: {reason}; see {log_path}")
        self.log_path = log_path


def _file_checks(lines: DataFrame) -> DataFrame:
    """Per file: when it ``landed``, its valid ``lines``, their ``hourly_rows`` and its ``first_bad`` line."""
    checked = ingest.checked_lines(ingest.scan_lines(lines))
    valid = F.col("reason").isNull()
    checks = checked.groupBy("file_name").agg(
        F.count(F.when(valid, 1)).alias("lines"),
        F.coalesce(F.sum(F.when(valid, F.col("n") - 1)), F.lit(0)).cast("long").alias("hourly_rows"),
        F.min(F.when(~valid, F.struct("line_no", "reason"))).alias("first_bad"),
    )
    landed = lines.groupBy("file_name").agg(F.min("received_at").alias("landed"))
    return landed.join(checks, "file_name", "left").fillna(0, ["lines", "hourly_rows"])


def strict_load(lines: DataFrame, out_dir: str) -> dict[str, str]:
    """Load files in the order in which they landed, up to the first malformed line.

    That line stops the load with ``LoadStopped``: its file leaves nothing behind, the
    files before it stay loaded and later ones are not started.  All lines are checked
    before anything is written, so a stop at any point leaves no part of a file.  The
    ``log`` table has a row per file: its status, lines, hourly rows and what was wrong.
    """
    spark, log_path = lines.sparkSession, f"{out_dir}/log"
    checks = stage_table(_file_checks(lines), "strict-load")
    turn = F.struct("landed", "file_name")
    stop = checks.where("first_bad IS NOT NULL").orderBy("landed", "file_name").select("landed", "file_name", "first_bad.*").first()
    at = F.struct(F.lit(stop.landed).cast("timestamp_ntz"), F.lit(stop.file_name)) if stop else None
    status = F.when(turn < at, "loaded").when(turn == at, "failed").otherwise("not_started") if stop else F.lit("loaded")
    log = checks.withColumn("status", status)
    loaded, failed = F.col("status") == "loaded", F.col("status") == "failed"
    paths = load_observation_files(lines.join(log.where(loaded).select("file_name"), "file_name", "left_semi"), out_dir)
    storage.write_table(
        log.select(
            "file_name", "status", F.when(loaded, F.col("lines")).alias("lines"), F.when(loaded, F.col("hourly_rows")).alias("hourly_rows"),
            F.when(failed, F.col("first_bad.line_no")).alias("bad_line_no"), F.when(failed, F.col("first_bad.reason")).alias("reason"),
        ),
        log_path,
    )
    if stop:
        raise LoadStopped(stop.file_name, stop.line_no, stop.reason, log_path)
    return {**paths, "log": log_path}


def partition_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Rows read back per table and year partition."""
    out = None
    for name in ("hourly", "daily"):
        df = spark.read.parquet(paths[name]).groupBy("year").agg(
            F.count(F.lit(1)).alias("row_count")
        ).select(F.lit(name).alias("table_name"), F.col("year").cast("int"), "row_count")
        out = df if out is None else out.unionByName(df)
    return out


# ----------------------------------------------------------------- merge


def merge_resent(
    winners: DataFrame, hourly: DataFrame, daily: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merged (daily with ``source``, hourly) tables.

    Loaded rows count once; loaded rows of delivered station-days are dropped
    with an anti join on the station-day and the delivered rows are added.  Loaded
    rows are dealt out by station-day once; copies and replaced days go in place, and
    the result lies in so few tasks that it can be written without another exchange.
    Merging the same delivery into the result again gives the same tables.
    """
    line_daily, line_hourly = ingest.fact_tables(winners)
    delivered = never_broadcast(winners.select(*K))
    tasks = tasks_for(hourly)
    kept_daily = (
        dealt(daily.select(*ingest.DAILY_COLUMNS), *K, tasks=tasks).distinct()
        .join(delivered, K, "left_anti")
        .withColumn("source", F.lit("loaded"))
    )
    new_daily = line_daily.select(*ingest.DAILY_COLUMNS).coalesce(tasks).withColumn("source", F.lit("line"))
    kept_hourly = dealt(hourly.select(*ingest.HOURLY_COLUMNS), *K, tasks=tasks).distinct().join(delivered, K, "left_anti")
    merged_daily = kept_daily.unionByName(new_daily).select(*MERGED_DAILY_COLUMNS)
    merged_hourly = kept_hourly.unionByName(line_hourly.select(*ingest.HOURLY_COLUMNS).coalesce(tasks))
    return merged_daily, merged_hourly


def write_merged(merged_daily: DataFrame, merged_hourly: DataFrame, out_dir: str) -> dict[str, str]:
    paths = {"daily": f"{out_dir}/daily", "hourly": f"{out_dir}/hourly"}
    storage.write_table(storage.with_year(merged_daily), paths["daily"], "year", K, in_place=True)
    storage.write_table(storage.with_year(merged_hourly), paths["hourly"], "year", [*K, "read_hour"], in_place=True)
    return paths


# ----------------------------------------------------------- incremental


LEDGER_COLUMNS = [
    "file_name", "first_received", "lines", "valid_lines", "rejected_lines", "hourly_rows",
]


LEDGER_SCHEMA = (
    "file_name string, first_received timestamp_ntz, lines long, valid_lines long, "
    "rejected_lines long, hourly_rows long, staged string"
)


class IncrementalLoad:
    """File-by-file load with a ledger of finished files, resumable anywhere.

    ``state_dir`` holds ``ledger/`` (appended Parquet rows, one per finished
    file, naming the staging folder of its batch) and ``staged/`` (one fresh
    folder per batch attempt).  Folders of attempts that stopped before their
    ledger rows were written are never read.
    """

    def __init__(self, spark: SparkSession, lines: DataFrame, state_dir: str):
        self.spark = spark
        self.lines = lines
        self.state_dir = state_dir.rstrip("/")
        self.ledger_path = f"{self.state_dir}/ledger"

    def ledger(self) -> DataFrame:
        if storage.path_exists(self.spark, self.ledger_path):
            # A first append that stopped early leaves a folder without data.
            return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path)
        return self.spark.createDataFrame([], LEDGER_SCHEMA)

    def pending_files(self) -> DataFrame:
        """Delivered file names not yet in the ledger."""
        return (
            self.lines.select("file_name").distinct()
            .join(self.ledger().select("file_name"), "file_name", "left_anti")
        )

    def run_batch(self, files: list[str]) -> None:
        """Stage the lines of ``files`` and record them in the ledger."""
        staged = f"{self.state_dir}/staged/{uuid.uuid4().hex}"
        batch = self.lines.where(F.col("file_name").isin(files))
        checked = ingest.checked_lines(ingest.scan_lines(batch, dedupe=True))
        storage.write_table(
            checked.select("file_name", "line_no", "received_at", "value", "reason", "read_date", "n"), staged
        )
        st = self.spark.read.parquet(staged)
        led = (
            batch.groupBy("file_name").agg(F.min("received_at").alias("first_received"))
            .join(
                st.groupBy("file_name").agg(
                    F.count(F.lit(1)).alias("lines"),
                    F.count(F.when(F.col("reason").isNull(), 1)).alias("valid_lines"),
                    F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected_lines"),
                    F.coalesce(F.sum(F.when(F.col("reason").isNull(), F.col("n") - 1)), F.lit(0))
                    .cast("long").alias("hourly_rows"),
                ),
                "file_name", "left",
            )
            .select(
                "file_name", "first_received",
                *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                  for c in ("lines", "valid_lines", "rejected_lines", "hourly_rows")],
                F.lit(staged).alias("staged"),
            )
        )
        led.write.mode("append").parquet(self.ledger_path)

    def run(self, files_per_batch: int = 8, stop_after: int | None = None) -> None:
        """Load every pending file; ``stop_after`` batches simulates a stop."""
        names = sorted(r.file_name for r in self.pending_files().collect())
        done = 0
        for i in range(0, len(names), files_per_batch):
            if stop_after is not None and done >= stop_after:
                return
            self.run_batch(names[i:i + files_per_batch])
            done += 1

    def _staged(self) -> DataFrame:
        """Checked lines of the batches named in the ledger.

        A batch that stopped before its ledger rows were written is not named
        and is never read; repeated lines collapse in the winner maximum.
        """
        folders = sorted({r.staged for r in self.ledger().select("staged").distinct().collect()})
        return self.spark.read.parquet(*folders)

    def _winners(self) -> DataFrame:
        return ingest.winning_lines(ingest.gathered_by_station(self._staged(), tasks_for(self._staged())))

    def _rejects(self) -> DataFrame:
        return ingest.rejects_from_checked(self._staged())

    def facts(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Daily, hourly and rejects over the batches named in the ledger."""
        return *ingest.fact_tables(self._winners()), self._rejects()

    def write_facts(self) -> dict[str, str]:
        """Write the ``daily``, ``hourly`` and ``rejects`` tables of all files in the
        ledger into the state folder; return their paths."""
        paths = {name: f"{self.state_dir}/{name}" for name in ("daily", "hourly", "rejects")}
        _write_winners(self._winners(), paths)
        storage.write_table(self._rejects(), paths["rejects"])
        return paths

    def ledger_view(self) -> DataFrame:
        """One row per file (its latest ledger entry)."""
        led = self.ledger()
        return led.groupBy("file_name").agg(
            F.max(F.struct("staged", *LEDGER_COLUMNS[1:])).alias("r")
        ).select("file_name", *[F.col(f"r.{c}").alias(c) for c in LEDGER_COLUMNS[1:]])
