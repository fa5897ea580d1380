"""A folder of published tables: immutable versions plus a small append-only log per table.

Each write goes to a new directory; a table changes only when a row naming
the new version is appended to its log.  Readers take the latest log row, so
they never see a half-written or refused write, and a history snapshot is
never written over the one being read.  Partitioned tables record one path per
partition, which lets a backfill replace some months and keep the others
without copying or deleting them.  The log rows are written with Spark, so the
folder can live on any file system Spark reads.

The same log row names what the version was made from: the delivered files that
a load checked, one row each in a ledger beside the table, and for a derived table
the versions of its inputs.  A run that stopped anywhere can so tell what is left.

Tables that must change together share a commit: their log rows count only once a row
in the folder's own commit log names it.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.contracts import TableContract
from kedai.operators.dedup import known_keys
from kedai.session import materialize

LOG_SCHEMA = "version long, written_at timestamp, kind string, paths string, files string, inputs string, commit string"
# A ledger in this many parts becomes one again with the next, so reading it doesn't take longer with every load.
LEDGER_PARTS = 30


class RefusedWrite(Exception):
    """A table write that failed its contract checks; nothing was published.

    ``rows`` are all rows of the refused write and ``offending`` those that broke a rule.
    """

    def __init__(self, table: str, problems: list[str], rows: DataFrame, offending: DataFrame):
        super().__init__(f"{table}: " + "; ".join(problems))
        self.table = table
        self.problems = problems
        self.rows = rows
        self.offending = offending


@dataclass
class Version:
    """One published state of a table: where its rows and its ledger lie, and its inputs' versions."""

    version: int
    paths: dict[str, str]
    kind: str = "whole"
    files: list[str] = field(default_factory=list)
    inputs: dict[str, int] = field(default_factory=dict)


def check_rows(table: str, rows: DataFrame, contract: TableContract, key: tuple[str, ...] | None = None,
               required: tuple[str, ...] | None = None, kept: DataFrame | None = None) -> int:
    """Refuses ``rows`` with nulls in required columns or repeated keys, both found in one pass; their number.

    Keys must also differ from those of ``kept``, the stored rows that stay beside the new ones.
    Keys of several columns are long, so their hashes are counted; only where these repeat are the keys compared.
    """
    required = contract.required if required is None else required
    key = contract.key if key is None else key
    nulls = [F.count_if(F.col(c).isNull()).alias(f"null_{i}") for i, c in enumerate(required)]
    counted = F.struct(*key) if len(key) == 1 else F.xxhash64(*key)
    found = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(counted).alias("keys"), *nulls).first()
    problems = [f"{c} is null in {found[f'null_{i}']} rows" for i, c in enumerate(required) if found[f"null_{i}"]]
    repeated = []
    if found["keys"] < found["rows"]:
        repeats = rows.groupBy(*key).count().where(F.col("count") > 1).select(*key)
        if number := repeats.count():
            repeated.append(repeats)
            problems.append(f"key ({', '.join(key)}) repeats for {number} values")
    if kept is not None and found["rows"] and (known := known_keys(kept, rows, key)).count():
        repeated.append(known)
        problems.append(f"key ({', '.join(key)}) is stored already for {known.count()} values")
    if problems:
        lacking = reduce(or_, [F.col(c).isNull() for c in required], F.lit(False))
        offending = rows.where(lacking)
        if repeated:
            # Stored, so that Spark knows how few they are and need not shuffle all rows to find theirs.
            keys = materialize(reduce(DataFrame.unionByName, repeated).distinct(), "repeated-keys")
            offending = offending.unionByName(rows.where(~lacking).join(keys, list(key), "left_semi"))
        raise RefusedWrite(table, problems, rows, offending)
    return found["rows"]


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commit: str | None = None

    def _log_path(self, table: str) -> str:
        return f"{self.root}/{table}/_log"

    def _read_log(self, path: str, schema: str) -> DataFrame | None:
        """The rows of a log, or None if nothing was ever written to it."""
        try:
            return self.spark.read.schema(schema).json(path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def _add_to_log(self, path: str, **row) -> None:
        # A row of constants is written without starting a Python worker, which would take longer than the write.
        self.spark.range(1, numPartitions=1).select(*[F.lit(v).alias(k) for k, v in row.items()]).write.mode("append").json(path)

    @contextmanager
    def together(self) -> Iterator[None]:
        """Tables published inside, each once, change for readers all at the end, or not at all if that is not reached."""
        self._commit = uuid.uuid4().hex
        try:
            yield
            self._add_to_log(f"{self.root}/_commits", commit=self._commit)
        finally:
            self._commit = None

    def latest(self, table: str) -> Version | None:
        """The current version of ``table``, or None if nothing is published."""
        return self.version(table)

    def version(self, table: str, number: int | None = None) -> Version | None:
        """Version ``number`` of ``table``, by default the latest; None if there is none."""
        log = self._read_log(self._log_path(table), LOG_SCHEMA)
        if log is None:
            return None
        if number is not None:
            log = log.where(F.col("version") == number)
        row = log.orderBy(F.col("version").desc()).limit(1).collect()
        if row and row[0].commit is not None:  # it counts only if the commit log names it
            alone, commits = log.where("commit is null"), self._read_log(f"{self.root}/_commits", "commit string")
            log = alone if commits is None else alone.unionByName(log.join(commits, "commit", "left_semi"))
            row = log.orderBy(F.col("version").desc()).limit(1).collect()
        if not row:
            return None
        r = row[0]
        return Version(r.version, json.loads(r.paths), r.kind, json.loads(r.files or "[]"), json.loads(r.inputs or "{}"))

    def versions(self, *tables: str) -> dict[str, int]:
        """The current version number of each published table."""
        return {t: v.version for t in tables if (v := self.latest(t))}

    def built_from(self, table: str, *inputs: str) -> bool:
        """Whether the stored ``table`` was made from the current versions of ``inputs``."""
        version = self.latest(table)
        return version is not None and version.inputs == self.versions(*inputs)

    def read(self, table: str) -> DataFrame | None:
        """The rows of the current version of ``table``, or None if nothing is published."""
        v = self.latest(table)
        return None if v is None else self.rows(v)

    def files(self, table: str) -> DataFrame | None:
        """The ledger of ``table``: every delivered file that a load checked, with its outcome."""
        v = self.latest(table)
        return self.spark.read.parquet(*v.files) if v and v.files else None

    def rows(self, v: Version, only: set[str] | None = None) -> DataFrame | None:
        """The rows of a version, or of some of its partitions; None if it has none."""
        paths = {k: p for k, p in v.paths.items() if only is None or k in only}
        if not paths:
            return None
        if v.kind != "partitioned":
            return self.spark.read.parquet(*paths.values())
        by_base: dict[str, list[str]] = {}
        for path in paths.values():
            by_base.setdefault(path.rsplit("/", 1)[0], []).append(path)
        return reduce(DataFrame.unionByName, [self.spark.read.option("basePath", base).parquet(*of)
                                              for base, of in by_base.items()])

    def _publish(self, table: str, current: Version | None, paths: dict[str, str], kind: str, files: DataFrame | None,
                 inputs: dict[str, int] | None) -> Version:
        """Makes the written paths, and the ledger rows of ``files``, the next version: one log row."""
        ledger = list(current.files) if current else []
        if files is not None:
            if len(ledger) >= LEDGER_PARTS:
                files, ledger = files.unionByName(self.spark.read.parquet(*ledger)), []
            ledger.append(self._new_dir(table, "files"))
            files.coalesce(1).write.parquet(ledger[-1])
        version = Version((current.version if current else 0) + 1, paths, kind, ledger, inputs or {})
        self._add_to_log(self._log_path(table), version=version.version, written_at=_dt.datetime.now(_dt.timezone.utc), kind=kind,
                         paths=json.dumps(paths), files=json.dumps(ledger), inputs=json.dumps(version.inputs),
                         commit=F.lit(self._commit).cast("string"))
        return version

    def _new_dir(self, table: str, kind: str = "data") -> str:
        return f"{self.root}/{table}/{kind}/{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"

    def publish(self, table: str, df: DataFrame, contract: TableContract | None = None, partition_by: str | None = None,
                replace_partitions: bool = False, cleared: set[str] | None = None, files: DataFrame | None = None,
                inputs: dict[str, int] | None = None, **checks) -> Version:
        """Write ``df`` as a new version, check it, then publish it.

        With ``partition_by``, ``replace_partitions`` keeps the current version's
        other partitions and replaces only those present in ``df``, plus the
        ``cleared`` ones, which are dropped from the version.  A partition is written as a
        few large files, by as many tasks as its size needs.

        ``files`` are ledger rows of newly checked deliveries, ``inputs`` the versions that
        ``df`` was made from; both are published together with the rows.
        """
        path = self._new_dir(table)
        if partition_by:
            df.hint("rebalance", F.col(partition_by)).write.partitionBy(partition_by).parquet(path)
        else:
            df.write.parquet(path)
        written = self.spark.read.schema(df.schema).parquet(path)
        current = self.latest(table)
        parts, kept = {"": path}, {}
        if partition_by:
            parts = {r[0]: f"{path}/{partition_by}={r[0]}" for r in
                     written.select(F.col(partition_by).cast("string")).distinct().collect()}
            if replace_partitions and current is not None:
                kept = {k: p for k, p in current.paths.items() if k not in parts and k not in (cleared or ())}
        if contract is not None:
            # Keys that hold the partition's date can't repeat in another partition.
            apart = "order_date" in (checks.get("key") or contract.key)
            stays = self.rows(Version(0, kept, current.kind)) if kept and not apart else None
            check_rows(table, written, contract, kept=stays, **checks)
        return self._publish(table, current, {**kept, **parts}, "partitioned" if partition_by else "whole", files, inputs)

    def append(self, table: str, df: DataFrame, contract: TableContract, files: DataFrame | None = None) -> DataFrame | None:
        """Write ``df``, check it against the stored rows too, then add it as a new batch; its rows, or None without any.

        ``files`` are the ledger rows of the deliveries it came from; they are recorded also
        if no row did.
        """
        path = self._new_dir(table)
        df.write.parquet(path)
        written = self.spark.read.schema(df.schema).parquet(path)
        current = self.latest(table)
        added = check_rows(table, written, contract, kept=self.rows(current) if current else None)
        if not added and files is None:
            return None
        parts = dict(current.paths) if current else {}
        if added or not parts:
            parts[f"batch-{len(parts) + 1:06d}"] = path
        self._publish(table, current, parts, "batches", files, None)
        return written if added else None
