"""Ranks, running totals and order statistics that avoid sorting a whole group in one task."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    map_from_arrays,
    shiftright,
    size,
    spark_partition_id,
    try_element_at,
    zeroifnull,
)

from featureloom.functions import ColumnOrName, collection_literal
from featureloom.workspace import materialize

# Number of bits resolved in each pass of `RankedColumn.values_at`.
RADIX_BITS = 12


def small_table_window(by: Sequence[str] = ()) -> WindowSpec:
    """Return a window partitioned by `by`, or a global one. Use only on tables of bounded size."""
    return Window.partitionBy(*by or [lit(0)])


def with_running_totals(
    rows: DataFrame,
    order_by: Sequence[ColumnOrName],
    sum_cols: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number (`place`), `running_<col>` and `total_<col>` within each group.

    A plain window would process each group in a single task. Instead, the rows are range
    partitioned, and each partition's running totals are offset by the totals of the preceding
    partitions. The partitioned data is materialized because the range boundaries are sampled and
    would change on recomputation.

    `order_by` must be unique within a group, and the `by` columns must not be null.
    """
    ranged = rows.repartitionByRange(*by, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    ranged = materialize(ranged, "ranges")
    range_key = [*by, "_range"]

    group_window = small_table_window(by)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        ranged.groupBy(range_key)
        .agg(count("*").alias("_rows"), *[F.sum(name).alias(name) for name in sum_cols])
        .select(
            *range_key,
            *[
                zeroifnull(F.sum(name).over(preceding_window)).alias(f"before_{name}")
                for name in ["_rows", *sum_cols]
            ],
            *[
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in sum_cols
            ],
        )
    )

    range_window = Window.partitionBy(range_key).orderBy(*order_by)
    sum_window = range_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranged.join(offsets, range_key).select(
        *rows.columns,
        (col("before__rows") + F.row_number().over(range_window)).alias("place"),
        *[
            (col(f"before_{name}") + F.sum(name).over(sum_window)).alias(
                f"running_{name}"
            )
            for name in sum_cols
        ],
        *[f"total_{name}" for name in sum_cols],
    )


def top_k(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top k rows of each group, with their row number in `place`.

    Spark limits each task to k rows per group before the shuffle, so large groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= k)


class RankedColumn:
    """Exact order statistics of a non-null integer column, computed without sorting it."""

    def __init__(self, rows: DataFrame, column: str):
        self._values = rows.select(col(column).cast("long").alias("value"))
        summary = self._values.agg(count("*"), F.min("value"), F.max("value"))
        self.n_rows, self._low, self._high = summary.first()

    def values_at(self, ranks: Collection[int]) -> dict[int, int]:
        """Return the value at each 0-based rank, using radix selection.

        Each pass buckets the remaining candidates by their next 12 bits. Only counts are shuffled,
        at most one row per rank is collected, and six passes cover the full 64-bit range.
        """
        if not all(0 <= rank < self.n_rows for rank in ranks):
            raise ValueError(f"Ranks must lie below the row count, {self.n_rows}")
        if not ranks:
            return {}
        shift = max((self._high - self._low).bit_length() - RADIX_BITS, 0)
        buckets = self._narrow(self._values.withColumn("before", lit(0)), shift, ranks)
        while shift > 0:
            offset_by_prefix = map_from_arrays(
                collection_literal(
                    [bucket.prefix for bucket in buckets], "array<long>"
                ),
                collection_literal(
                    [bucket.before for bucket in buckets], "array<long>"
                ),
            )
            offset = try_element_at(offset_by_prefix, shiftright("value", shift))
            shift = max(shift - RADIX_BITS, 0)
            buckets = self._narrow(
                self._values.withColumn("before", offset).dropna(), shift, ranks
            )
        return {rank: bucket.prefix for bucket in buckets for rank in bucket.ranks}

    def slice_starts(self, n_slices: int) -> list[int]:
        """Return the lower bound of every slice except the first.

        Rank r belongs to slice n_slices * r // n. An empty slice has the same lower bound as the
        next one. Trailing empty slices are omitted.
        """
        ranks = [
            self.rows_before_slice(index, n_slices) for index in range(1, n_slices)
        ]
        values = self.values_at({rank for rank in ranks if rank < self.n_rows})
        return [values[rank] for rank in ranks if rank in values]

    def rows_before_slice(self, slice_index: int, n_slices: int) -> int:
        """Return the number of rows in the slices preceding `slice_index`."""
        return -(-slice_index * self.n_rows // n_slices)

    @staticmethod
    def _narrow(candidates: DataFrame, shift: int, ranks: Collection[int]) -> list[Row]:
        """Collect the `prefix` buckets that contain `ranks`, with their row offsets (`before`)."""
        counts = candidates.groupBy(
            "before", shiftright("value", shift).alias("prefix")
        ).count()
        parent_window = Window.partitionBy("before").orderBy("prefix")
        offset = col("before") + F.sum("count").over(parent_window) - col("count")
        ranks_in_bucket = F.filter(
            collection_literal(list(ranks), "array<long>"),
            lambda rank: (rank - col("before")).between(0, col("count") - 1),
        )
        buckets = counts.withColumn("before", offset).withColumn(
            "ranks", ranks_in_bucket
        )
        return buckets.filter(size("ranks") > 0).collect()
