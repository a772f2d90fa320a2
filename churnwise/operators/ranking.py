"""Exact global ranks and order statistics without funnelling rows into one task.

A global ``row_number()`` window puts every row into a single partition. Here
the rows are range-partitioned and sorted instead, the partition contents are
frozen with a reliable checkpoint (range bounds come from sampling, so a
recomputation could cut the ranges elsewhere), and a rank is the number of rows
in earlier partitions plus the row's position inside its own partition. Only
one count per partition reaches the driver.

Sort keys that repeat heavily (one value holding a third of the rows) are
split across partitions by an added hash column; ties among fully equal keys
get consecutive ranks in an unspecified order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.workspace import ensure_checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def _partitions(spark: SparkSession, requested: int | None) -> int:
    if requested:
        return requested
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def global_rank(df: DataFrame, order: list[Column], rank_name: str = "rank",
                partitions: int | None = None, spread: list[str] | None = None) -> DataFrame:
    """Add a 1-based rank over the whole DataFrame in the given sort order.

    ``spread`` names columns hashed into a final sort key so that many rows
    with an equal sort key still land in several partitions.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = _partitions(spark, partitions)
    keys = list(order)
    if spread:
        keys.append(F.xxhash64(*[F.col(c) for c in spread]))
    ranged = df.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys)
    frozen = ranged.withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    counts = frozen.groupBy("_pid").count().collect()
    offsets = [0] * (max([r["_pid"] for r in counts], default=-1) + 1)
    running = 0
    for r in sorted(counts, key=lambda r: r["_pid"]):
        offsets[r["_pid"]] = running
        running += r["count"]
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets] or [F.lit(0).cast("long")]),
                          F.col("_pid") + 1)
    position = F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), _POSITION_BITS)
    return frozen.withColumn(rank_name, offset + position + 1).drop("_pid")


def values_at_ranks(df: DataFrame, column: str, ranks: list[int]) -> dict[int, tuple[int, int]]:
    """For each rank the value at it, counted from 1 upwards, and how many rows have smaller ones.

    ``column`` holds 64-bit hashes. Rows are counted by the first bits of their
    value, then by more bits for the prefixes that hold a wanted rank only, so a few
    thousand counts reach Spark's driver whatever the number of rows.
    """
    found, known_bits = {rank: (0, 0) for rank in ranks}, 0
    for bits in (12, 24, 36, 48, 64) if ranks else ():
        prefix = F.shiftright(column, 64 - bits) if bits < 64 else F.col(column)
        inside = F.shiftright(column, 64 - known_bits).isin([p for p, _ in found.values()]) if known_bits else F.lit(True)
        counts = sorted(tuple(r) for r in df.where(inside).groupBy(prefix.alias("p")).count().collect())
        for rank, (start, smaller) in found.items():
            for p, n in counts:
                if known_bits and p >> (bits - known_bits) != start:
                    continue
                if smaller + n >= rank:
                    found[rank] = p, smaller
                    break
                smaller += n
        known_bits = bits
    return found


def order_statistics(df: DataFrame, group: str, value: str, targets: DataFrame,
                     partitions: int | None = None) -> DataFrame:
    """The ``r``-th smallest ``value`` per ``group`` for each wanted rank.

    ``targets`` holds ``(group, r)`` rows. Returns ``(group, r, value)``; a
    rank beyond the group's size gives no row.
    """
    ranked = global_rank(df.select(group, value, F.rand(0).alias("_salt")), [F.col(group), F.col(value)], "_g",
                         partitions, spread=["_salt"])
    starts = ranked.groupBy(group).agg(F.min("_g").alias("_start"))
    local = ranked.join(F.broadcast(starts), group).withColumn("r", F.col("_g") - F.col("_start") + 1)
    return local.join(targets, [group, "r"]).select(group, "r", value)
