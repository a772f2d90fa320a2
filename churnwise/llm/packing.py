"""Packing token ids of documents into fixed windows with little padding.

A document longer than the window is cut into full windows and a rest; other
documents stay whole. Rests are grouped into length classes, and the number of
rests per class is all that the plan needs: combinations of up to three classes
that fill a window exactly are the columns of a non-negative least-squares
problem whose solution says how often to use each. Counts are rounded down, and
what remains is packed greedily, largest class first. The plan's size depends on
the window alone, so it is made on Spark's driver; the pieces find their place in
it by their rank within their class and never leave the executors.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.batches import slices, utf8_texts
from churnwise.llm.tokens import ID_BYTES, chunk_ids

WINDOW = 2048
GRAIN = 8  # tokens per length class; at most this many per piece are lost to rounding

PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary, "
                "part int, length_class int, rank_in_part long")
_PIECE_TYPES = [pa.int64()] * 5 + [pa.binary(), pa.int32(), pa.int32(), pa.int64()]


def _cut(batches: Iterable[pa.RecordBatch], tokenizer_file: str, end_id: int, window: int,
         grain: int) -> Iterator[pa.RecordBatch]:
    """Encode documents, cut them into pieces and number the pieces of each length class."""
    part, encode = TaskContext.get().partitionId(), chunk_ids(tokenizer_file).of_text
    end, ranks = end_id.to_bytes(ID_BYTES, "little"), Counter()
    names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
    for batch in slices(batches):
        rows = []
        for doc, text in zip(batch["doc_id"].to_pylist(), utf8_texts(batch["text"]), strict=True):
            ids = encode(text) + end
            total = len(ids) // ID_BYTES
            for start in range(0, total, window):
                piece = ids[start * ID_BYTES:(start + window) * ID_BYTES]
                length = len(piece) // ID_BYTES
                kind = -(-length // grain)
                rows.append((doc, start, length, zlib.crc32(piece), total, piece, part, kind, ranks[kind]))
                ranks[kind] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(v, k) for v, k in zip(zip(*rows), _PIECE_TYPES, strict=True)], names=names)


def fillings(classes: list[int], size: int) -> list[tuple[int, ...]]:
    """Combinations of one to three of the classes, largest first, that add up to the size."""
    there = set(classes)
    found = [(size,)] if size in there else []
    for a in sorted(there, reverse=True):
        if 2 * a >= size and size - a in there:
            found.append((a, size - a))
        found += [(a, b, size - a - b) for b in there if a >= b >= size - a - b > 0 and size - a - b in there]
    return found


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises |matrix x - target|, by the active-set method."""
    columns = matrix.shape[1]
    x, active = np.zeros(columns), np.zeros(columns, dtype=bool)
    for _ in range(3 * len(target)):
        gradient = matrix.T @ (target - matrix @ x)
        gradient[active] = -np.inf
        best = int(np.argmax(gradient)) if columns else 0
        if not columns or gradient[best] <= 1e-9 * max(1.0, float(np.abs(target).max(initial=0))):
            break
        active[best] = True
        while True:
            chosen = np.flatnonzero(active)
            solved = np.linalg.lstsq(matrix[:, chosen], target, rcond=None)[0]
            if solved.min() > 0:
                x[:] = 0
                x[chosen] = solved
                break
            falling = solved <= 0
            now = x[chosen]
            step = np.min(now[falling] / np.maximum(now[falling] - solved[falling], 1e-12))
            x[chosen] = now + step * (solved - now)
            gone = chosen[falling & (x[chosen] <= 1e-9)]
            x[gone] = 0
            active[gone if len(gone) else chosen[np.argmin(solved)]] = False
            if not active.any():
                break
    return x


def packing_plan(histogram: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of length classes with their repeat counts that use up the histogram exactly."""
    left = Counter({kind: n for kind, n in histogram.items() if n > 0})
    plan = []
    if full := left.pop(size, 0):
        plan.append(((size,), full))
    patterns, kinds = fillings(list(left), size), sorted(left)
    row = {kind: i for i, kind in enumerate(kinds)}
    matrix = np.zeros((len(kinds), len(patterns)))
    for j, pattern in enumerate(patterns):
        for kind in pattern:
            matrix[row[kind], j] += 1
    repeats = non_negative_least_squares(matrix, np.array([left[k] for k in kinds], dtype=float))
    for j in np.argsort(-repeats, kind="stable"):
        uses = Counter(patterns[j])
        times = min(int(repeats[j]), *(left[k] // n for k, n in uses.items()))
        if times > 0:
            plan.append((patterns[j], times))
            left.subtract({k: n * times for k, n in uses.items()})
    while left := +left:
        space, pattern, uses = size, [], Counter()
        for kind in sorted(left, reverse=True):
            times = min(space // kind, left[kind])
            if times:
                uses[kind] = times
                pattern += [kind] * times
                space -= kind * times
        times = min(left[k] // n for k, n in uses.items())
        plan.append((tuple(pattern), times))
        left.subtract({k: n * times for k, n in uses.items()})
    return plan


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """(class, first rank, rank after the last, first sequence, place in the sequence)."""
    used, sequence, slots = Counter(), 0, []
    for pattern, times in plan:
        for place, kind in zip(count(), pattern):
            slots.append((kind, used[kind], used[kind] + times, sequence, place))
            used[kind] += times
        sequence += times
    return slots


def pack_documents(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                   window: int = WINDOW, grain: int = GRAIN) -> DataFrame:
    """Pack every whole ``text``, encoded and closed by ``end_id``, into windows.

    Returns one row per piece: doc_id, start (ids of its document before it),
    length, ids_crc32, doc_tokens, ids (little-endian 32-bit), sequence_id and
    offset (its place there, gapless from 0). ``folder`` is a new folder on shared
    storage that receives the pieces. A null text counts as empty and is packed
    as its end id; null and repeated ids are kept; an empty table gives no rows;
    other columns are ignored. A sequence is padded to ``window`` unless its
    length is a power of two.
    """
    spark = docs.sparkSession
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        partial(_cut, tokenizer_file=tokenizer_file, end_id=end_id, window=window, grain=grain),
        PIECE_SCHEMA).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    per_part = pieces.groupBy("part", "length_class").count()
    histogram = {r["length_class"]: r["n"] for r in
                 per_part.groupBy("length_class").agg(F.sum("count").alias("n")).collect()}
    slots = spark.createDataFrame(
        _slots(packing_plan(histogram, -(-window // grain))),
        "slot_class int, first_rank long, end_rank long, first_sequence long, place int")
    earlier = Window.partitionBy("length_class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("part", "length_class", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["part", "length_class"]).withColumn("rank", F.col("before") + F.col("rank_in_part"))
    # the slots are as many as the window has classes, whatever the number of documents
    placed = ranked.join(F.broadcast(slots), (F.col("length_class") == F.col("slot_class"))
                         & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")))
    placed = placed.withColumn("sequence_id", F.col("first_sequence") + F.col("rank") - F.col("first_rank"))
    inside = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(inside), F.lit(0))).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids", "sequence_id", "offset")
