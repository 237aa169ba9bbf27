"""Crash-safe outputs built on atomic, versioned commits.

Every write goes to a new numbered subdirectory, such as ``commit=00000007-append``, and becomes visible only once Spark
writes its ``_SUCCESS`` marker. Readers never see a partial write, a job may read the table it is about to modify, and
nothing is ever deleted. Each location supports one writer at a time.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tremorlake.operators.ordering import last_per_key
from tremorlake.operators.skew import probe_join
from tremorlake.sources.tables import empty_table
from tremorlake.workspace import resolve_hadoop_path

# A full commit supersedes all earlier commits; a merged one supersedes all appends and upserts since the last full one.
# A bulk commit is an append that is too large to be worth merging.
FULL = "full"
BULK = "bulk"
MERGED = "merged"
APPEND = "append"
UPSERT = "upsert"
MAX_SMALL_COMMITS = 32

_COMMIT_FOLDER = re.compile(
    r"(?P<path>.*/commit=(?P<number>[0-9]+)-(?P<kind>[a-z0-9]+))(/_SUCCESS)?"
)


class Commit(NamedTuple):
    """Metadata for a single write to a location."""

    number: int
    kind: str
    path: str


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths matching a glob pattern on any file system that Spark can read."""
    filesystem, glob = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(glob) or []
    )


def _list_commits(spark: SparkSession, pattern: str) -> list[Commit]:
    matches = (_COMMIT_FOLDER.fullmatch(path) for path in list_paths(spark, pattern))
    return [
        Commit(int(match["number"]), match["kind"], match["path"])
        for match in matches
        if match
    ]


def list_completed_commits(spark: SparkSession, location: str) -> list[Commit]:
    """List the completed commits at ``location``, oldest first."""
    return _list_commits(spark, f"{location}/commit=*/_SUCCESS")


def commit(
    spark: SparkSession, writer: DataFrameWriter, location: str, kind: str = FULL
) -> str:
    """Save a configured writer's output to the next commit directory under ``location`` and return its path."""
    number = 1 + max(
        (entry.number for entry in _list_commits(spark, f"{location}/commit=*")),
        default=0,
    )
    path = f"{location}/commit={number:08d}-{kind}"
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(path)
    return path


def get_latest_commit_path(spark: SparkSession, location: str) -> str:
    """Return the directory of the latest completed commit at ``location``."""
    commits = list_completed_commits(spark, location)
    if not commits:
        raise FileNotFoundError(f"Nothing has been written to {location}")
    return commits[-1].path


def write_report(df: DataFrame, location: str, kind: str = FULL) -> DataFrame:
    """Commit ``df`` as the current Parquet table at ``location`` and read it back."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(
        commit(spark, df.write.format("parquet"), location, kind)
    )


def read_report(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest table written by ``write_report``."""
    return spark.read.parquet(get_latest_commit_path(spark, location))


@dataclass(frozen=True)
class StoredTable:
    """A keyed, merge-on-read Parquet table that is updated by writing only the changed rows.

    ``seed`` holds the table's initial rows, which are read in place and never copied or modified.
    Columns of ``schema`` missing from the seed or a write are null. If ``unique`` is false, each key has a few rows,
    which are replaced together.
    """

    spark: SparkSession
    location: str
    schema: str
    key: Sequence[str]
    seed: DataFrame | None = None
    partition_by: Sequence[str] = ()
    unique: bool = True

    def read(self, through: float = math.inf) -> DataFrame:
        """Read the latest snapshot, or the one as of commit ``through``. Later writes do not affect the result."""
        base_commits, delta_commits = self.live_commits(through)
        df = self._with_seed(
            base_commits + [entry for entry in delta_commits if entry.kind == APPEND]
        )
        if upsert_commits := [entry for entry in delta_commits if entry.kind != APPEND]:
            unchanged_df = df.join(
                self._scan(upsert_commits).select(*self.key),
                list(self.key),
                "left_anti",
            )
            df = unchanged_df.unionByName(self._newest_rows(upsert_commits))
        return self._conform(df)

    def read_versions(self) -> DataFrame:
        """Read the current rows along with some superseded versions. Unlike ``read``, this is a plain scan."""
        base_commits, delta_commits = self.live_commits()
        return self._with_seed(base_commits + delta_commits)

    def read_written(self, commits: list[Commit]) -> DataFrame:
        """Read the rows written by ``commits``, skipping merged commits, which contain no new data."""
        return self._scan([entry for entry in commits if entry.kind != MERGED]).drop(
            "commit"
        )

    def read_changes(self, after: int, through: int) -> DataFrame:
        """Return the rows added (``change`` 1) and removed (-1) between two commits.

        An append-only range does not read any earlier commits.
        """
        commits = [
            entry
            for entry in list_completed_commits(self.spark, self.location)
            if after < entry.number <= through
        ]
        written_df = self.read_written(commits)
        kinds = {entry.kind for entry in commits}
        if not kinds & {UPSERT, FULL}:
            return written_df.selectExpr("*", "1 AS change")
        changes_df = (
            self.read(through)
            .selectExpr("*", "1 AS change")
            .union(self.read(after).selectExpr("*", "-1"))
        )
        return (
            changes_df
            if FULL in kinds
            else probe_join(
                written_df.select(*self.key).distinct(), changes_df, self.key, "inner"
            )
        )

    def append(self, df: DataFrame) -> None:
        """Append rows whose keys are known to be new."""
        self._write(df, APPEND)

    def append_missing(self, df: DataFrame) -> None:
        """Append the rows whose keys are not yet in the table. Keys must be distinct within ``df``."""
        if self.seed is not None or self.exists():
            df = probe_join(
                df, self.read_versions().select(*self.key), self.key, "left_anti"
            )
        self.append(df)

    def load_missing(self, df: DataFrame) -> None:
        """Bulk load rows with new keys. Like ``append_missing``, but for input that may be as large as the table.

        The initial load of an unseeded table is a full commit, so it also supersedes any seed supplied later.
        """
        kind = FULL if self.seed is None and not self.exists() else BULK
        self._write(
            df.join(
                self.read_versions().select(*self.key), list(self.key), "left_anti"
            ),
            kind,
        )

    def upsert(self, df: DataFrame) -> None:
        """Insert rows, replacing any stored rows with the same key."""
        self._write(df, UPSERT)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        self._write(df, FULL)

    def compact(self) -> None:
        """Rewrite the table as a single full commit that supersedes all earlier commits."""
        self.replace(self.read())

    def merge_small_commits(self, allowed: int = MAX_SMALL_COMMITS) -> None:
        """Compact the delta commits into one if there are more than ``allowed``. Base commits are not rewritten."""
        _, delta_commits = self.live_commits()
        if len(delta_commits) > allowed:
            self._write(self._newest_rows(delta_commits), MERGED)

    def exists(self) -> bool:
        """Return whether the table has any completed commits."""
        return self.version() > 0

    def version(self) -> int:
        """Return the latest completed commit number, or 0 if there is none."""
        return max(
            (
                entry.number
                for entry in list_completed_commits(self.spark, self.location)
            ),
            default=0,
        )

    def live_commits(
        self, through: float = math.inf
    ) -> tuple[list[Commit], list[Commit]]:
        """Return the active base commits (full, bulk) and delta commits (append, upsert, merged)."""
        base_commits, delta_commits = [], []
        for entry in list_completed_commits(self.spark, self.location):
            if entry.number > through:
                break
            if entry.kind == FULL:
                base_commits = []
            if entry.kind in (FULL, MERGED):
                delta_commits = []
            (base_commits if entry.kind in (FULL, BULK) else delta_commits).append(
                entry
            )
        return base_commits, delta_commits

    def _with_seed(self, commits: list[Commit]) -> DataFrame:
        df = self._scan(commits).drop("commit")
        if self.seed is None or any(entry.kind == FULL for entry in commits):
            return df
        return self._conform(self.seed).unionByName(df)

    def _newest_rows(self, commits: list[Commit]) -> DataFrame:
        df = self._scan(commits)
        if len(commits) > 1 and self.unique:
            df = last_per_key(df, self.key, ["commit"])
        elif len(commits) > 1:
            is_latest_expr = f"commit = max(commit) OVER (PARTITION BY {', '.join(self.key)}) AS _newest"
            df = df.selectExpr("*", is_latest_expr).filter("_newest").drop("_newest")
        return df.drop("commit")

    def _scan(self, commits: list[Commit]) -> DataFrame:
        schema = f"{self.schema}, commit string"
        if not commits:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.location)
        return reader.parquet(*(entry.path for entry in commits))

    def _conform(self, df: DataFrame) -> DataFrame:
        column_types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(self.schema)
        }
        null_exprs = {
            name: f"CAST(NULL AS {column_types[name]}) AS {name}"
            for name in column_types.keys() - df.columns
        }
        return df.selectExpr(*(null_exprs.get(name, name) for name in column_types))

    def _write(self, df: DataFrame, kind: str) -> None:
        writer = (
            self._conform(df).write.format("parquet").partitionBy(*self.partition_by)
        )
        commit(self.spark, writer, self.location, kind)
