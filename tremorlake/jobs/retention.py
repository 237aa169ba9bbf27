"""Find obsolete folders in a store. No job deletes them; they are only listed for a retention policy to act on."""

from pyspark.sql import DataFrame

from tremorlake.jobs.panels import get_high_water_mark
from tremorlake.jobs.publishing import exported_through
from tremorlake.sources.stored import Commit, StoredTable, list_completed_commits
from tremorlake.sources.tables import create_local_table
from tremorlake.store import Store
from tremorlake.workspace import get_folder_size_bytes


def find_obsolete_folders(store: Store) -> DataFrame:
    """Return ``(table, commit, path, n_bytes)`` for each commit that no job will read again.

    The indexes, panel and export are incremental consumers that resume from their high-water marks. The table snapshot
    at each mark and all later commits are retained until that consumer advances. Reports and delivered alerts are never
    listed. In-flight readers may still need a superseded commit, so allow a grace period before deleting it.
    """
    consumer_versions = {
        "catalog": [
            store.event_ids.through(),
            store.event_index.through(),
            get_high_water_mark(store.panel),
        ],
        "published": [exported_through(store.published)],
    }
    rows = [
        (
            name,
            commit.number,
            commit.path,
            get_folder_size_bytes(store.spark, commit.path),
        )
        for name, table in store.tables().items()
        for commit in _find_obsolete_commits(
            table,
            [
                version
                for version in consumer_versions.get(name, [])
                if version is not None
            ],
        )
    ]
    return create_local_table(
        store.spark, rows, "table string, commit int, path string, n_bytes bigint"
    )


def _find_obsolete_commits(
    table: StoredTable, consumer_versions: list[int]
) -> list[Commit]:
    min_version = min([table.version(), *consumer_versions])
    base_commits, delta_commits = table.live_commits(min_version)
    retained_commits = {*base_commits, *delta_commits}
    commits = list_completed_commits(table.spark, table.location)
    return [
        commit
        for commit in commits
        if commit.number <= min_version and commit not in retained_commits
    ]
