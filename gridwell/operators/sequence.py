"""Ordered numbering and running totals without funnelling a whole group into one task.

A window partitioned only by a group key sends the group to one task; a report workbook or a
source can hold a large share of all rows.  The operators here split the order into bounded
pieces and combine small per-piece totals:

- ``running_total``: running sums over caller-supplied ordered blocks (one window over the
  block totals of a group, then windows within each block);
- ``number_by_position``: numbering by an integer position with a two-level block hierarchy,
  so every window is bounded;
- ``number_in_order``: numbering by (key, position) where the key is any sortable column,
  using range-partitioned key counts for the key offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridwell.session import shared_dir


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    block_cols: Sequence[str],
    order_cols: Sequence,
    value: Column,
    name: str,
    exclusive: bool = False,
) -> DataFrame:
    """Add ``name`` = running sum of ``value`` within each group, in (block_cols, order_cols) order.

    ``block_cols`` must be columns of ``df`` whose order agrees with the full order (for
    example a workbook and ``floor(row_idx / n)``).  Ties in ``order_cols`` are broken
    arbitrarily, as with ``row_number``.  ``exclusive`` gives the sum of the earlier rows only.
    """
    group_cols, block_cols = list(group_cols), list(block_cols)
    # One exchange by block: the block totals and the within-block ranks both reuse it.
    keyed = df.withColumn("__v", value).repartition(*[F.col(c) for c in group_cols + block_cols])
    totals = keyed.groupBy(*group_cols, *block_cols).agg(F.sum("__v").alias("__block_sum"))
    over_blocks = (
        Window.partitionBy(*group_cols).orderBy(*block_cols).rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        *group_cols,
        *block_cols,
        F.coalesce(F.sum("__block_sum").over(over_blocks), F.lit(0)).alias("__offset"),
    )
    within = Window.partitionBy(*group_cols, *block_cols).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = keyed.withColumn("__inner", F.sum("__v").over(within))
    out = ranked.join(offsets, [*group_cols, *block_cols])
    total = F.col("__offset") + F.col("__inner")
    if exclusive:
        total = total - F.col("__v")
    return out.withColumn(name, total).drop("__v", "__inner", "__offset")


def number_by_position(
    df: DataFrame,
    group_cols: Sequence[str],
    position: str,
    order_cols: Sequence,
    name: str,
    start: int = 0,
    bits: int = 14,
    offsets: DataFrame | None = None,
) -> DataFrame:
    """Number rows start, start+1, ... within each group in order of a non-negative integer
    ``position`` (ties broken by ``order_cols``), with every window bounded in size.

    Positions are grouped into blocks of 2**bits and blocks into super-blocks of 2**bits
    blocks.  Super-block offsets come from a window over one row per super-block, block
    offsets from windows over the blocks of one super-block, and row ranks from windows
    over the rows of one block, so no window partition holds more than 2**bits rows for
    groups of up to 2**(3*bits) rows, however large one group is.

    ``offsets`` (``group_cols`` and ``__offset``) moves the numbers of each group. Rows stay where
    their block was ranked and offsets come to them, so none are broadcast.
    """
    group_cols = list(group_cols)
    keyed = (
        df.withColumn("__b1", F.shiftright(F.col(position).cast("long"), bits))
        .withColumn("__b2", F.shiftright(F.col(position).cast("long"), 2 * bits))
        .repartition(*[F.col(c) for c in group_cols], F.col("__b1"))
    )
    per_block = keyed.groupBy(*group_cols, "__b2", "__b1").agg(F.count(F.lit(1)).alias("__n1"))
    per_super = per_block.groupBy(*group_cols, "__b2").agg(F.sum("__n1").alias("__n2"))
    before = Window.unboundedPreceding
    super_offsets = per_super.select(
        *group_cols,
        "__b2",
        F.coalesce(F.sum("__n2").over(Window.partitionBy(*group_cols).orderBy("__b2").rowsBetween(before, -1)), F.lit(0)).alias("__o2"),
    )
    block_offsets = per_block.select(
        *group_cols,
        "__b2",
        "__b1",
        F.coalesce(
            F.sum("__n1").over(Window.partitionBy(*group_cols, "__b2").orderBy("__b1").rowsBetween(before, -1)), F.lit(0)
        ).alias("__o1"),
    ).join(super_offsets.hint("merge"), [*group_cols, "__b2"])
    total = F.col("__o2") + F.col("__o1")
    if offsets is not None:
        block_offsets, total = block_offsets.join(offsets.hint("merge"), group_cols), total + F.col("__offset")
    block_offsets = block_offsets.select(*group_cols, "__b1", total.alias("__before"))
    ranked = keyed.withColumn(
        "__rank", F.row_number().over(Window.partitionBy(*group_cols, "__b1").orderBy(F.col(position), *order_cols))
    )
    out = ranked.join(block_offsets.hint("merge"), [*group_cols, "__b1"])
    number = F.col("__before") + F.col("__rank") - F.lit(1) + F.lit(start)
    return out.withColumn(name, number.cast("long")).drop("__b1", "__b2", "__before", "__rank")


def number_in_order(
    df: DataFrame,
    group_cols: Sequence[str],
    key: str,
    position: str,
    order_cols: Sequence,
    name: str,
    start: int = 0,
) -> DataFrame:
    """Number rows start, start+1, ... within each group in (key, position, order_cols) order,
    where ``key`` is any sortable column (such as a workbook path) and ``position`` a
    non-negative integer.

    Keys are counted (one row per key), range-partitioned by (group, key) and checkpointed so
    that partition membership is fixed; partition offsets come from a window over one row per
    partition, key offsets from windows within one partition, and row ranks within a key from
    ``number_by_position``.  No window holds a whole group, however many keys it has.
    """
    group_cols = list(group_cols)
    shared_dir(df.sparkSession)  # where the checkpoint goes
    per_key = df.groupBy(*group_cols, key).agg(F.count(F.lit(1)).alias("__kn"))
    ranged = (
        per_key.repartitionByRange(*[F.col(c) for c in group_cols], F.col(key))
        .withColumn("__pid", F.spark_partition_id())
        .checkpoint()
    )
    before = Window.unboundedPreceding
    part_window = Window.partitionBy(*group_cols).orderBy("__pid").rowsBetween(before, -1)
    part_offsets = (
        ranged.groupBy(*group_cols, "__pid")
        .agg(F.sum("__kn").alias("__pn"))
        .select(*group_cols, "__pid", F.coalesce(F.sum("__pn").over(part_window), F.lit(0)).alias("__po"))
    )
    key_window = Window.partitionBy(*group_cols, "__pid").orderBy(key).rowsBetween(before, -1)
    key_offsets = (
        ranged.withColumn("__ko", F.coalesce(F.sum("__kn").over(key_window), F.lit(0)))
        .join(part_offsets.hint("merge"), [*group_cols, "__pid"])
        .select(*group_cols, key, (F.col("__po") + F.col("__ko")).alias("__offset"))
    )
    return number_by_position(df, [*group_cols, key], position, order_cols, name, start, offsets=key_offsets)
