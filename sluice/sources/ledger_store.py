"""The ledger store: an append-only log of ledger row versions that several jobs may write at once.

Parquet files cannot be updated in place, so a status change appends a new version of the row. Every write puts its rows into
a folder of their own and then takes the next number of a commit log; rows have that number as version. The given base table
is version 0 and is never rewritten. The newest version of each id is the current ledger.

A claim is a version that counts only if it is the first one made on the row version it was made for (its ``basis``). So
promotions may claim the same loads at the same time, without waiting for each other: the log's order decides who has them.

``compact`` writes the current state as a snapshot; reads then start from it and take only what was written since, so the
log does not slow reads down as it grows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.ledger import LEDGER_COLUMNS
from sluice.sources.commit_log import CommitLog

STATE_COLUMNS = [*LEDGER_COLUMNS, "claimed_by", "basis", "version"]
STORED_SCHEMA = ("uuid string, data_name string, date_info string, source_path string, status string, msg string, "
                 "update_date timestamp, claimed_by string, basis bigint, version bigint, folder string")


class LedgerStore:
    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None):
        self.spark = spark
        self.base = base
        self._rows = f"{root.rstrip('/')}/ledger_rows"
        self._log = CommitLog(spark, f"{root.rstrip('/')}/ledger_log")

    def _versions(self, until: int | None = None) -> DataFrame:
        """Row versions from the newest snapshot on (else from the base), as of log number ``until``."""
        log = self._log.read()
        entries = [e for e in log.collect() if until is None or e.number <= until]  # one a write
        snapshot = max((e for e in entries if e.through is not None), key=lambda e: (e.through, e.number), default=None)
        used = [e.folder for e in entries if e.through is None and (snapshot is None or e.number > snapshot.through)]
        if snapshot is not None:
            used.append(snapshot.folder)
        base = self.base if snapshot is None else None
        out = self.spark.createDataFrame([], STORED_SCHEMA).select(*STATE_COLUMNS) if base is None else base.select(
            *LEDGER_COLUMNS, F.lit(None).cast("string").alias("claimed_by"), F.lit(0).cast("bigint").alias("basis"),
            F.lit(0).cast("bigint").alias("version"))
        if used:
            stored = (self.spark.read.schema(STORED_SCHEMA).option("basePath", self._rows)
                      .parquet(*[f"{self._rows}/folder={folder}" for folder in used])
                      .join(F.broadcast(log.select("folder", "number")), "folder")
                      .withColumn("version", F.coalesce("version", "number"))
                      .withColumn("basis", F.coalesce("basis", "version")).select(*STATE_COLUMNS))
            out = stored if base is None else out.unionByName(stored)
        return out

    def versions(self) -> DataFrame:
        """Stored row versions with their ``version`` number, from the newest snapshot on (else from the base)."""
        return self._versions().select(*LEDGER_COLUMNS, "version")

    def state(self, until: int | None = None) -> DataFrame:
        """The ledger with ``claimed_by``, ``basis`` and ``version`` of each row, as of log number ``until`` or now."""
        order = F.struct("basis", F.col("version") > F.col("basis"), -F.col("version"), "update_date")
        newest = F.max_by(F.struct(*STATE_COLUMNS[1:]), order).alias("_row")
        return self._versions(until).groupBy("uuid").agg(newest).select("uuid", "_row.*")

    def current(self) -> DataFrame:
        """The ledger as of now: the newest version of every id."""
        return self.state().select(*LEDGER_COLUMNS)

    def compact(self) -> int:
        """Write the current state as a snapshot that later reads start from; returns its number.

        Rows appended meanwhile have later numbers than the snapshot covers, so they stay in force.
        """
        through = self._log.read().agg(F.max("number")).first()[0] or 0
        return self._write(self.state(through), through)

    def append(self, rows: DataFrame) -> int:
        """Append new row versions (ledger columns); returns the version number used."""
        new = {c: F.lit(None).cast(kind) for c, kind in (("claimed_by", "string"), ("basis", "bigint"), ("version", "bigint"))}
        return self._write(rows.select(*LEDGER_COLUMNS).withColumns(new))

    def claim(self, claimant: str, now: Column, which: Column | None = None) -> DataFrame:
        """Take loads for ``claimant``: all with status STAGING, or those that meet ``which`` (a condition on ``state``).

        Returns the loads it got, with status PROCESSING. Those that others claimed first stay theirs.
        """
        wanted = self.state().where(F.col("status") == "STAGING" if which is None else which)
        number = self._write(wanted.withColumns({
            "status": F.lit("PROCESSING"), "update_date": now, "claimed_by": F.lit(claimant), "basis": F.col("version"),
            "version": F.lit(None).cast("bigint")}))
        return self.state(number).where(F.col("version") == number)

    def _write(self, rows: DataFrame, through: int | None = None) -> int:
        folder = uuid.uuid4().hex
        rows.select(*STATE_COLUMNS).write.parquet(f"{self._rows}/folder={folder}")
        return self._log.add(folder, through)
