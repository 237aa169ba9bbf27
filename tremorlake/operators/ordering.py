"""Order-dependent operations that handle skew by never shuffling a whole group into one task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tremorlake.workspace import materialize


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``. Map-side aggregation prevents shuffle skew from hot keys."""
    return _pick_per_key(df, keys, order_by, "min_by")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``."""
    return _pick_per_key(df, keys, order_by, "max_by")


def _pick_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    value_columns = ", ".join(name for name in df.columns if name not in keys)
    agg_expr = expr(
        f"{agg_func}(struct({value_columns}), struct({', '.join(order_by)})) AS _picked"
    )
    return df.groupBy(*keys).agg(agg_expr).selectExpr(*keys, "_picked.*")


@dataclass(frozen=True)
class Ranges:
    """A few large groups of weighted rows, range-partitioned by sort order across the cluster.

    ``totals`` has one row per group and range: its ``_weight``, the cumulative weight of earlier ranges (``_offset``)
    and the group's ``_total``. It has at most one row per partition plus one per group.
    """

    rows: DataFrame
    totals: DataFrame
    by: Sequence[str]
    order: Sequence[str]
    weight: str

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order_by: Sequence[str],
        weight: str = "1",
        by: Sequence[str] = (),
    ) -> "Ranges":
        """Range-partition ``df``. The result is materialized because Spark's range boundaries are nondeterministic."""
        partitioned = materialize(
            df.repartitionByRange(*by, *order_by).selectExpr(
                "*", "spark_partition_id() AS _range"
            )
        )
        partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
        totals = (
            partitioned.groupBy(*by, "_range")
            .agg(expr(f"sum({weight}) AS _weight"))
            .selectExpr(
                "*",
                f"sum(_weight) OVER ({partition_clause} ORDER BY _range) - _weight AS _offset",
                f"sum(_weight) OVER ({partition_clause}) AS _total",
            )
        )
        return cls(partitioned, totals, by, order_by, weight)

    def running_total(
        self, output_column: str, range_filter: str = "true"
    ) -> DataFrame:
        """Return the rows of ranges matching ``range_filter``, with the inclusive cumulative weight in their group."""
        keys = [*self.by, "_range"]
        window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(self.order)} ROWS UNBOUNDED PRECEDING"
        with_offsets = self.rows.join(broadcast(self.totals.filter(range_filter)), keys)
        return with_offsets.selectExpr(
            "*", f"_offset + sum({self.weight}) OVER ({window}) AS {output_column}"
        )

    def quantiles(
        self, output_column: str, probabilities: Sequence[float]
    ) -> DataFrame:
        """Compute an array of exact, interpolated quantiles per group. Only the ranges containing them are sorted."""
        (value_column,) = self.order
        positions = [f"{probability}D * (_total - 1)" for probability in probabilities]
        range_filter = " OR ".join(
            f"{position} BETWEEN _offset - 1 AND _offset + _weight"
            for position in positions
        )

        def interpolate(position: str) -> str:
            lower, upper = (
                f"min({value_column}) FILTER (WHERE _through > {round_func}({position}))"
                for round_func in ("floor", "ceil")
            )
            return f"{lower} + ({position} - floor({position})) * ({upper} - {lower})"

        quantiles_expr = expr(
            f"array({', '.join(map(interpolate, positions))}) AS {output_column}"
        )
        return (
            self.running_total("_through", range_filter)
            .groupBy(*self.by, "_total")
            .agg(quantiles_expr)
            .drop("_total")
        )


def with_row_number(
    df: DataFrame, output_column: str, order_by: Sequence[str]
) -> DataFrame:
    """Add a 1-based row number by ``order_by``, avoiding the single partition that a global window would require."""
    return (
        Ranges.of(df, order_by)
        .running_total(output_column)
        .select(*df.columns, output_column)
    )


def join_as_of(
    df: DataFrame,
    time_column: str,
    versions: DataFrame,
    key: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Join each row to the latest version of its ``key``, by ``order_by``, that was in effect at its ``time_column``.

    The first ``order_by`` column is the version's valid-from time; null means no lower bound. Rows and versions are
    range-partitioned together, and the last preceding version is broadcast to each range. Even a hot key with a third
    of both inputs is therefore spread over many tasks, with no many-to-many join.
    """
    version_fields = ", ".join([*order_by, *versions.drop(key, *order_by).columns])
    combined = df.selectExpr(
        f"{key} AS _key", f"{time_column} AS _time", "struct(*) AS _row"
    ).unionByName(
        versions.dropna(subset=key).selectExpr(
            f"{key} AS _key",
            f"{order_by[0]} AS _time",
            f"struct({version_fields}) _version",
        ),
        allowMissingColumns=True,
    )
    partitioned = Ranges.of(combined, ["_key", "_time", "_row"]).rows
    preceding_version_sql = "max(_last) OVER (ORDER BY _range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _earlier"
    last_versions = partitioned.groupBy("_range").agg(
        expr("max(struct(_key, _version)) FILTER (WHERE _row IS NULL) AS _last")
    )
    local_version_sql = "max(_version) OVER (PARTITION BY _range, _key ORDER BY _time)"
    return (
        partitioned.join(
            broadcast(last_versions.selectExpr("_range", preceding_version_sql)),
            "_range",
        )
        .selectExpr(
            "_row",
            f"coalesce({local_version_sql}, if(_earlier._key = _key, _earlier._version, NULL)) AS _held",
        )
        .filter("_row IS NOT NULL")
        .select("_row.*", "_held.*")
    )
