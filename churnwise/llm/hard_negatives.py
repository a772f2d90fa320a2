"""Hard negatives for contrastive training, by threshold joins over an inverted index.

An anchor's positives are the rows of its label that are most like it. Its hard
negatives are rows of other labels that are nearly as like it as a positive is, but
not so much that they may be mislabelled.

Both are found by joins with a threshold (L2AP). A row's last components cannot reach
the threshold alone if their norm is small, so the inverted index of a block leaves
them out. Partial scores are accumulated over the index, pairs whose remaining norms
cannot lift them over the threshold are dropped, and the rest is completed. The
threshold starts high and is lowered until each anchor has all that it asks for, or
nothing lower counts.

Blocks of queries meet all blocks of rows; a task holds one such pair at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
BLOCK_ROWS = 8192
QUERY_ROWS = 128
GROUP = 8  # components that are scored at once
FIRST_SHARE, SHARE_STEP, LEAST_SHARE = 0.6, 0.7, 0.1  # thresholds for positives, of the highest score that norms allow
WINDOW_STEPS = 4  # thresholds for negatives, from the upper to the lower end of their window

BLOCK_SCHEMA = "dims int, numbers binary, vectors binary"


def _blocks(batches: Iterable[pa.RecordBatch], rows: int, columns: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    """Whole-number vectors of equal length in blocks, with some columns of numbers."""
    held: dict[int, list[tuple[tuple[int, ...], np.ndarray]]] = {}

    def packed(dims: int) -> pa.RecordBatch:
        numbers, vectors = zip(*held.pop(dims), strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array([dims], pa.int32()), pa.array([np.array(numbers, np.int64).tobytes()]),
             pa.array([np.floor(np.stack(vectors) * SCALE).tobytes()])], names=["dims", "numbers", "vectors"])

    for batch in batches:
        for numbers, vector in zip(zip(*(batch[c].to_pylist() for c in columns), strict=True), batch["embedding"], strict=True):
            values = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
            held.setdefault(len(values), []).append((numbers, values))
            if len(held[len(values)]) >= rows:
                yield packed(len(values))
    for dims in list(held):
        yield packed(dims)


class VectorBlock:
    """Vectors that are searched for high inner products with queries."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.ends = [*range(GROUP, vectors.shape[1], GROUP), vectors.shape[1]]
        self.rest = self.remaining(vectors)

    def remaining(self, vectors: np.ndarray) -> np.ndarray:
        """Norms of all components, and of those after each group of them."""
        squares = np.concatenate([np.cumsum((vectors ** 2)[:, ::-1], axis=1)[:, ::-1], np.zeros((len(vectors), 1))], axis=1)
        return np.sqrt(squares[:, [0, *self.ends]])

    def above(self, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, place, score) of all pairs that score at least the query's threshold; exact below 2**53."""
        ahead = self.remaining(queries)
        with np.errstate(divide="ignore", invalid="ignore"):
            reach = np.nan_to_num(np.min(least / ahead[:, 0], initial=np.inf), nan=0.0)
        # how many groups of a row's components are in the lists; those after them have too small a norm
        listed = np.minimum((self.rest * (1 + 1e-9) >= reach).sum(axis=1), len(self.ends))
        order = np.argsort(-listed, kind="stable")
        scores, start = np.zeros((len(queries), len(order))), 0
        for group, end in enumerate(self.ends):
            rows = order[:int((listed > group).sum())]
            scores[:, :len(rows)] += queries[:, start:end] @ self.vectors[rows, start:end].T
            start = end
        bound = scores + ahead[:, listed[order]] * self.rest[order, listed[order]] * (1 + 1e-9)
        query, column = np.nonzero(bound >= least[:, None] - 1e-6)
        place, score = order[column], scores[query, column]
        for group in range(int(listed.min(initial=len(self.ends))), len(self.ends)):
            part = slice(self.ends[group - 1] if group else 0, self.ends[group])
            open_ = listed[place] <= group
            score[open_] += np.einsum("ij,ij->i", queries[query[open_], part], self.vectors[place[open_], part])
            known = np.maximum(listed[place], group + 1)
            alive = score + ahead[query, known] * self.rest[place, known] * (1 + 1e-9) >= least[query] - 1e-6
            query, place, score = query[alive], place[alive], score[alive]
        good = score >= least[query]
        return query[good], place[good], score[good].astype(np.int64)


def _first(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """The places of each query's k highest scores, ties to the smaller id."""
    order = np.lexsort((ids, -scores, query))
    starts = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - starts < k]


def best_alike(queries: np.ndarray, keys: np.ndarray, block: VectorBlock, ids: np.ndarray, k: int) -> list[np.ndarray]:
    """(query, id, score) of each query's k best other rows of a block, as far as they score 0 or more."""
    norms, longest = block.remaining(queries)[:, 0], block.rest[:, 0].max()
    left, share, found = np.arange(len(queries)), FIRST_SHARE, []
    while len(left):
        share = share if share >= LEAST_SHARE else 0.0
        query, place, score = block.above(queries[left], np.ceil(share * norms[left] * longest))
        other = ids[place] != keys[left[query]]
        query, place, score = query[other], place[other], score[other]
        full = np.bincount(query, minlength=len(left)) >= (k if share else 0)
        first = _first(query, ids[place], score, k)
        first = first[full[query[first]]]
        found.append((left[query[first]], ids[place[first]], score[first]))
        left, share = left[~full], share * SHARE_STEP
    return [np.concatenate(c) for c in zip(*found, strict=True)]


def best_in_window(queries: np.ndarray, lows: np.ndarray, highs: np.ndarray, labels: np.ndarray, block: VectorBlock,
                   ids: np.ndarray, block_labels: np.ndarray, k: int) -> list[np.ndarray]:
    """(query, id, score) of each query's k best rows of other labels that score between its low and its high."""
    left, found = np.flatnonzero(lows <= highs), [(np.empty(0, np.int64),) * 3]
    for step in range(1, WINDOW_STEPS + 1):
        if not len(left):
            break
        least = highs[left] - (highs[left] - lows[left]) * step // WINDOW_STEPS
        query, place, score = block.above(queries[left], least.astype(float))
        wanted = (score <= highs[left[query]]) & (block_labels[place] != labels[left[query]])
        query, place, score = query[wanted], place[wanted], score[wanted]
        full = np.bincount(query, minlength=len(left)) >= (k if step < WINDOW_STEPS else 0)
        first = _first(query, ids[place], score, k)
        first = first[full[query[first]]]
        found.append((left[query[first]], ids[place[first]], score[first]))
        left = left[~full]
    return [np.concatenate(c) for c in zip(*found, strict=True)]


def _pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Numbers and vectors of each block of queries and of the block of rows that it meets."""
    for batch in batches:
        for row in range(batch.num_rows):
            dims, asked, queries, held, vectors = (batch[c][row].as_py() for c in ("dims", "asked", "queries", "numbers", "vectors"))
            held = np.frombuffer(held, np.int64).reshape(-1, 2)
            vectors = np.frombuffer(vectors).reshape(len(held), dims)
            yield np.frombuffer(asked, np.int64), np.frombuffer(queries), held, vectors


def _positives(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for asked, queries, held, vectors in _pairs(batches):
        asked = asked.reshape(-1, 2)
        queries = queries.reshape(len(asked), vectors.shape[1])
        for label in np.intersect1d(asked[:, 1], held[:, 1]):
            mine, same = asked[:, 1] == label, held[:, 1] == label
            query, found, score = best_alike(queries[mine], asked[mine, 0], VectorBlock(vectors[same]), held[same, 0], k)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (asked[mine, 0][query], found, score)],
                                             names=["anchor_id", "positive_id", "positive_score"])


def _negatives(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for asked, queries, held, vectors in _pairs(batches):
        asked = asked.reshape(-1, 6)
        queries = queries.reshape(len(asked), vectors.shape[1])
        query, found, score = best_in_window(queries, asked[:, 4], asked[:, 5], asked[:, 1], VectorBlock(vectors), held[:, 0], held[:, 1], k)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*asked[query][:, [0, 2, 3]].T, found, score)],
                                         names=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def _whole(vector: Column) -> Column:
    """Whether a vector has finite components only."""
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   low_percent: int = 50, high_percent: int = 95) -> DataFrame:
    """Rows of other labels that score between two shares of a positive's score with the anchor.

    Both tables have vec_id, label and embedding. For each anchor and each of its
    best ``positives``: anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score. Scores are inner products of components times 256, rounded down;
    higher ones come first, ties by smaller vec_id.

    Rows with a null id or label and vectors that are null or hold null or non-finite
    components take no part; only vectors of equal length are compared. Of anchors
    that share an id one counts, that with the greatest label and vector. Repeated
    rows count as often as they occur. Empty tables give no rows.
    """
    spark = vectors.sparkSession
    of = [F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding"]
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & _whole(F.col("embedding"))
    held = vectors.where(usable).select(of).mapInArrow(
        partial(_blocks, rows=BLOCK_ROWS, columns=("vec_id", "label")), BLOCK_SCHEMA)
    chosen = anchors.where(usable).select(of).groupBy("vec_id").agg(F.max(F.struct("label", "embedding")).alias("of")) \
        .select("vec_id", "of.*")

    n_rows, n_anchors, tasks = vectors.count(), anchors.count(), max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def meeting(queries: DataFrame, columns: tuple[str, ...], n_queries: int) -> DataFrame:
        """Every block of queries beside every block of rows, on a grid of tasks that copies as little as possible."""
        across = min(tasks, max(1, round(math.sqrt(tasks * n_queries / max(1, n_rows)))))
        down = -(-tasks // across)
        place, every = (lambda column, n: F.pmod(F.xxhash64(column), F.lit(n))), (
            lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))))
        asked = queries.mapInArrow(partial(_blocks, rows=QUERY_ROWS, columns=columns), BLOCK_SCHEMA).select(
            "dims", F.col("numbers").alias("asked"), F.col("vectors").alias("queries"), place("numbers", across).alias("column"),
            every(down).alias("row"))
        # both sides are copied over the grid, so they are far larger than their tables and must never be broadcast
        return asked.hint("merge").join(held.select("*", place("numbers", down).alias("row"), every(across).alias("column")), ["row", "column", "dims"])

    def first(rows: DataFrame, by: list[str], found: str, score: str, k: int) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc(score), found)
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    alike = first(meeting(chosen, ("vec_id", "label"), n_anchors).mapInArrow(
        partial(_positives, k=positives), "anchor_id long, positive_id long, positive_score long"),
        ["anchor_id"], "positive_id", "positive_score", positives)
    windows = alike.join(chosen, F.col("anchor_id") == F.col("vec_id")).select(
        "vec_id", "label", "positive_id", "positive_score", F.expr(f"({low_percent} * positive_score + 99) div 100").alias("low"),
        F.expr(f"({high_percent} * positive_score) div 100").alias("high"), "embedding")
    near = meeting(windows, ("vec_id", "label", "positive_id", "positive_score", "low", "high"), positives * n_anchors).mapInArrow(
        partial(_negatives, k=negatives),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return first(near, ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives) \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
