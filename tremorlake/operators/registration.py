"""Resolve a batch of sign-ups as if they had been processed sequentially.

A sign-up is accepted unless an earlier *accepted* one has the same username or email. A rejected sign-up reserves
nothing, so one decision can depend on a chain of others and deduplicating by key would be wrong. The sequential greedy
result is computed in parallel passes (Blelloch, Fineman and Shun, 2012).
"""

from collections.abc import Iterator
from functools import reduce
from itertools import cycle

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from tremorlake.operators.components import connected_components
from tremorlake.operators.ordering import Ranges, with_row_number
from tremorlake.operators.skew import join_lookup, get_shuffle_partitions
from tremorlake.operators.users import validate_form_fields
from tremorlake.workspace import materialize, materialize_and_count

UNIQUE_COLUMNS = ["username", "email"]
SIGNUP_ORDER = ["submitted_at", "signup_id"]
SIGNUPS_PER_TASK = 200_000


def resolve_signups(
    signups: DataFrame, users: DataFrame, signups_per_task: int = SIGNUPS_PER_TASK
) -> DataFrame:
    """Return each distinct sign-up with its ``outcome`` and, if 'accepted', the next ``user_id`` in submission order."""
    validated = validate_form_fields(signups.dropDuplicates(["signup_id"]))
    candidates = _exclude_conflicts(
        validated.filter("reason IS NULL").select(*SIGNUP_ORDER, *UNIQUE_COLUMNS), users
    )
    max_user_id = users.selectExpr("coalesce(max(user_id), 0)").scalar()
    numbered = with_row_number(
        _select_accepted_signups(candidates, signups_per_task).select(*SIGNUP_ORDER),
        "turn",
        SIGNUP_ORDER,
    )
    assigned_ids = numbered.select(
        "signup_id", (max_user_id + col("turn")).alias("user_id")
    )
    outcome_sql = (
        "coalesce(reason, if(user_id IS NULL, 'taken', 'accepted')) AS outcome"
    )
    return validated.join(assigned_ids, "signup_id", "left").selectExpr(
        *signups.columns, outcome_sql, "user_id"
    )


def _exclude_conflicts(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    for name in UNIQUE_COLUMNS:
        candidates = join_lookup(
            candidates, existing.select(name).distinct(), [name], "left_anti"
        )
    return candidates.select(*SIGNUP_ORDER, *UNIQUE_COLUMNS)


def _select_accepted_signups(candidates: DataFrame, signups_per_task: int) -> DataFrame:
    """Alternate two exact steps, dropping sign-ups that conflict with newly accepted ones, until all are resolved.

    The first resolves most sign-ups, even on hot keys, but advances a dependency chain by only one link. The second
    processes all chains in parallel, each in submission order.
    """
    steps = cycle(
        [
            _select_uncontested_signups,
            lambda undecided: _resolve_conflict_groups(undecided, signups_per_task),
        ]
    )
    undecided, n_undecided = materialize_and_count(candidates)
    accepted_dfs = []
    while n_undecided:
        accepted_dfs.append(materialize(next(steps)(undecided)))
        undecided, n_undecided = materialize_and_count(
            _exclude_conflicts(undecided, accepted_dfs[-1])
        )
    return reduce(DataFrame.unionByName, accepted_dfs, undecided.limit(0))


def _select_uncontested_signups(undecided: DataFrame) -> DataFrame:
    """Return the undecided sign-ups that are the earliest for both their email and their username, if they have one."""
    signup_struct = f"struct({', '.join([*SIGNUP_ORDER, *UNIQUE_COLUMNS])})"
    return (
        undecided.selectExpr(
            f"posexplode(array({', '.join(UNIQUE_COLUMNS)})) AS (kind, claim)",
            f"{signup_struct} AS signup",
        )
        .filter("claim IS NOT NULL")
        .groupBy("kind", "claim")
        .agg(expr("min(signup) AS signup"))
        .groupBy("signup")
        .count()
        .filter("count = if(signup.username IS NULL, 1, 2)")
        .select("signup.*")
    )


def partition_by_conflict_group(signups: DataFrame, max_group_size: int) -> DataFrame:
    """Partition sign-ups by connected ``component`` of shared usernames and emails, sorted in submission order.

    A sign-up cannot affect another component or an earlier sign-up. Oversized components can therefore be limited to
    their earliest ``max_group_size`` sign-ups, deferring the rest to the next pass.
    """
    claims = signups.selectExpr(
        "signup_id AS a",
        f"posexplode(array({', '.join(UNIQUE_COLUMNS)})) AS (kind, claim)",
    ).dropna()
    edges = join_lookup(
        claims,
        claims.groupBy("kind", "claim").agg(expr("min(a) AS b")),
        ["kind", "claim"],
    )
    grouped = signups.join(
        connected_components(edges).withColumnRenamed("node", "signup_id"),
        "signup_id",
        "left",
    )
    grouped = materialize(
        grouped.withColumn("component", coalesce("component", "signup_id"))
    )
    oversized, n_oversized = materialize_and_count(
        grouped.groupBy("component").count().filter(f"count > {max_group_size}")
    )
    if n_oversized:
        ranges = Ranges.of(
            join_lookup(grouped, oversized, ["component"], "left_semi"),
            SIGNUP_ORDER,
            by=["component"],
        )
        earliest = (
            ranges.running_total("_turn", f"_offset < {max_group_size}")
            .filter(f"_turn <= {max_group_size}")
            .select(*grouped.columns)
        )
        grouped = join_lookup(
            grouped, oversized, ["component"], "left_anti"
        ).unionByName(earliest)
    return grouped.repartition(
        get_shuffle_partitions(signups), "component"
    ).sortWithinPartitions("component", *SIGNUP_ORDER)


def _resolve_conflict_groups(undecided: DataFrame, max_group_size: int) -> DataFrame:
    groups = partition_by_conflict_group(undecided, max_group_size)
    return groups.mapInArrow(_accept_in_order, groups.schema).drop("component")


def _accept_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_component = None
    taken_usernames = set()
    taken_emails = set()
    for batch in batches:
        accepted_mask = []
        for component, username, email in zip(
            *(batch[name].to_pylist() for name in ("component", *UNIQUE_COLUMNS))
        ):
            if component != current_component:
                current_component = component
                taken_usernames = set()
                taken_emails = set()
            accepted_mask.append(
                email not in taken_emails
                and (username is None or username not in taken_usernames)
            )
            if accepted_mask[-1]:
                taken_usernames.add(username)
                taken_emails.add(email)
        yield batch.filter(pa.array(accepted_mask, pa.bool_()))
