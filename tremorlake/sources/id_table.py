"""A bucketed index of a stored table's keys, for batch lookups without a full scan.

Small lookups use a filter that prunes buckets, and then row groups by *cell* (a hash sub-bucket). Large lookups
shuffle the batch's IDs to match the buckets. The stored IDs are never shuffled for a lookup.

An index *part* holds the keys written by a range of commits. The few commits since the last part are read directly
from the table, so lookups are never stale, regardless of which job writes to the table or where it fails.
"""

import re
import uuid
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod
from pyspark.sql.types import StructType

from tremorlake.operators import skew
from tremorlake.sources.stored import (
    FULL,
    StoredTable,
    list_completed_commits,
    list_paths,
)
from tremorlake.workspace import estimate_size_bytes, resolve_hadoop_path

IDS_PER_BUCKET = 1_000_000
LEAST_BUCKETS, MOST_BUCKETS = 16, 2**16
CELLS_PER_BUCKET = 1024
ROW_GROUP_BYTES = 2**18
MAX_LISTED_IDS = 5000
MAX_LOOSE_COMMITS = 16

_PART_FOLDER = re.compile(
    r"(.*/commits-([0-9]+)-to-([0-9]+)-in-([0-9]+)-buckets-[0-9a-f]+)/_SUCCESS"
)


class _TablePart(NamedTuple):
    first: int
    last: int
    n_buckets: int
    path: str


@dataclass(frozen=True)
class IdTable:
    """An index on the key of ``table``. ``schema`` lists the key first, followed by a few included columns."""

    table: StoredTable
    location: str
    schema: str

    def look_up(self, df: DataFrame) -> DataFrame:
        """Return all stored versions of the keys in ``df``. A table that fits in one task is scanned directly."""
        (key,), (parts, unindexed_df, n_commits) = self.table.key, self._contents()
        is_large = (n_commits or not parts) and estimate_size_bytes(
            unindexed_df
        ) > skew.ONE_TASK_BYTES
        if is_large or n_commits > MAX_LOOSE_COMMITS:
            self._add_part(parts, unindexed_df)
            parts, unindexed_df, _ = self._contents()
        ids = df.select(key).distinct()
        collected_ids = (
            ids.select(key, F.hash(key)).take(MAX_LISTED_IDS + 1) if parts else []
        )

        def look_up_in_part(part: _TablePart) -> DataFrame:
            if len(collected_ids) > MAX_LISTED_IDS:
                return self._read(part).join(
                    ids.repartition(part.n_buckets, key), key, "left_semi"
                )
            cells = {
                key_hash % (part.n_buckets * CELLS_PER_BUCKET)
                for _, key_hash in collected_ids
            }
            return self._read(part).filter(
                col(key).isin([key_value for key_value, _ in collected_ids])
                & col("cell").isin(cells)
            )

        matched_dfs = [look_up_in_part(part).drop("cell") for part in parts]
        return reduce(
            DataFrame.unionByName, matched_dfs, unindexed_df.join(ids, key, "left_semi")
        )

    def build(self) -> None:
        """Build the index regardless of table size, unless a valid one already exists."""
        parts, unindexed_df, _ = self._contents()
        if not parts:
            self._add_part(parts, unindexed_df)

    def through(self) -> int | None:
        """Return the last indexed commit number, or None if there are no active parts."""
        parts, _, _ = self._contents()
        return parts[-1].last if parts else None

    def _contents(self) -> tuple[list[_TablePart], DataFrame, int]:
        """Return the active parts (oldest first), the unindexed rows and the number of unindexed commits."""
        commits = list_completed_commits(self.table.spark, self.table.location)
        matches = map(
            _PART_FOLDER.fullmatch,
            list_paths(self.table.spark, f"{self.location}/commits-*/_SUCCESS"),
        )
        longest_by_start = {
            part.first: part
            for part in sorted(
                _TablePart(*map(int, match.groups()[1:]), match[1]) for match in matches
            )
        }
        last_full_commit = max(
            (entry.number for entry in commits if entry.kind == FULL), default=0
        )
        parts = (
            [longest_by_start[0]]
            if 0 in longest_by_start and longest_by_start[0].last >= last_full_commit
            else []
        )
        while parts and parts[-1].last + 1 in longest_by_start:
            parts.append(longest_by_start[parts[-1].last + 1])
        unindexed_commits = [
            entry
            for entry in commits
            if entry.number > (parts[-1].last if parts else last_full_commit)
        ]
        unindexed_df = (
            self.table.read_written(unindexed_commits)
            if parts
            else self.table.read_versions()
        )
        return (
            parts,
            unindexed_df.select(*StructType.fromDDL(self.schema).names),
            len(unindexed_commits),
        )

    def _add_part(self, parts: list[_TablePart], df: DataFrame) -> None:
        """Write unindexed rows as a new part, merging in the latest parts that are no larger to limit the part count."""
        (key,), parts, n_rows = self.table.key, list(parts), df.count()
        while parts and parts[-1].n_buckets <= _bucket_count(n_rows):
            part_df = self._read(parts.pop()).drop("cell")
            df = df.unionByName(part_df)
            n_rows = n_rows + part_df.count()
        first_commit = parts[-1].last + 1 if parts else 0
        n_buckets = _bucket_count(n_rows)
        suffix = uuid.uuid4().hex
        path = f"{self.location}/commits-{first_commit}-to-{self.table.version()}-in-{n_buckets}-buckets-{suffix}"
        # Spark uses the same hash for bucketing, so each cell maps to exactly one bucket.
        with_cell_df = df.withColumn(
            "cell", pmod(F.hash(key), n_buckets * CELLS_PER_BUCKET)
        )
        writer = (
            with_cell_df.repartition(n_buckets, key)
            .write.bucketBy(n_buckets, key)
            .sortBy("cell")
        )
        writer.option("parquet.block.size", ROW_GROUP_BYTES).saveAsTable(
            f"ids_{suffix}", "parquet", path=self._full(path)
        )
        self._forget(f"ids_{suffix}")

    def _read(self, part: _TablePart) -> DataFrame:
        """Read a part via a temporarily registered table, since Spark only gets bucketing metadata from the catalog."""
        (key,), table_name = self.table.key, f"ids_{uuid.uuid4().hex}"
        path = part.path.replace("\\", "\\\\").replace("'", "\\'")
        self.table.spark.sql(
            f"CREATE TABLE {table_name} ({self.schema}, cell int) USING parquet "
            f"CLUSTERED BY ({key}) INTO {part.n_buckets} BUCKETS LOCATION '{path}'"
        )
        try:
            return self.table.spark.table(table_name)
        finally:
            self._forget(table_name)

    def _full(self, path: str) -> str:
        return resolve_hadoop_path(self.table.spark, path)[1].toString()

    def _forget(self, table_name: str) -> None:
        """Drop a table from Spark's catalog. The table is external, so its files are not deleted."""
        self.table.spark.sql(f"DROP TABLE {table_name}")


def _bucket_count(n_ids: int) -> int:
    return min(
        max(2 ** (n_ids // IDS_PER_BUCKET).bit_length(), LEAST_BUCKETS), MOST_BUCKETS
    )
