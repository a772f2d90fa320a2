"""Exact nearest vectors by integer inner product, with MaxScore.

Vectors become integers, and every dimension is a posting list that holds its
value for each vector of a block. For one query each list has a bound on what it
can add to a score. Lists whose bounds together cannot lift a vector over the
current k-th best score are non-essential: the others are traversed for all
vectors, and the non-essential ones are probed, in order of their bounds, only for
vectors that are still competitive. Blocks are searched independently and their
best k merged.

Every block of queries meets every block of vectors, and a task holds one such pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
BLOCK_ROWS = 8192
QUERY_ROWS = 512
_FIRST_ROWS = 64  # scored in full to get a first k-th best score
_GROWTH = 8  # how many times the rows so far are searched before the bar is raised again

BLOCK_SCHEMA = "dims int, ids binary, lists binary"
BEST_SCHEMA = "query_id long, vec_id long, score long"


def _blocks(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Integer vectors in blocks of equal length, one posting list after another."""
    held: dict[int, list[tuple[int, np.ndarray]]] = {}

    def packed(dims: int) -> pa.RecordBatch:
        ids, vectors = zip(*held.pop(dims))
        lists = np.ascontiguousarray(np.stack(vectors).T)
        return pa.RecordBatch.from_arrays(
            [pa.array([dims], pa.int32()), pa.array([np.array(ids, "<i8").tobytes()]), pa.array([lists.tobytes()])],
            names=["dims", "ids", "lists"])

    for batch in batches:
        for key, vector in zip(batch["vec_id"].to_pylist(), batch["embedding"], strict=True):
            values = vector.values if vector.is_valid else None
            if key is None or values is None or values.null_count:
                continue
            values = np.asarray(values.to_numpy(zero_copy_only=False), dtype=np.float64)
            if not np.isfinite(values).all():
                continue
            held.setdefault(len(values), []).append((key, np.floor(values * SCALE)))
            if len(held[len(values)]) >= rows:
                yield packed(len(values))
    for dims in list(held):
        yield packed(dims)


def max_score(query: np.ndarray, lists: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, scores) of the k best vectors of a block, ties to the smaller id; exact below 2**53.

    The block is searched in growing parts, each with the k-th best score of those before it as its bar.
    """
    lowest, highest = lists.min(axis=1), lists.max(axis=1)
    most = np.maximum(query * lowest, query * highest)
    spread = most - np.minimum(query * lowest, query * highest)
    order = np.argsort(-spread, kind="stable")
    rest = np.concatenate([np.cumsum(spread[order][::-1])[::-1], [0.0]])
    start, stop = 0, min(_FIRST_ROWS, len(ids))
    places, scores = np.arange(stop), query @ lists[:, :stop]
    usual = float(scores.mean()) if stop else 0.0
    while True:
        best = np.lexsort((ids[places], -scores))[:k]
        places, scores = places[best], scores[best]
        if stop == len(ids):
            return places, scores
        bar = scores[-1] if len(scores) == k else -np.inf
        start, stop = stop, min(len(ids), _GROWTH * stop)
        # the essential lists leave less to gain than the gap between the usual score and the bar
        essential = max(1, int(np.searchsorted(-rest, -max(0.0, bar - usual))))
        found, reached = _competitive(query, lists[:, start:stop], most, order, essential, bar)
        places, scores = np.concatenate([places, start + found]), np.concatenate([scores, reached])


def _competitive(query: np.ndarray, lists: np.ndarray, most: np.ndarray, order: np.ndarray, essential: int,
                 bar: float) -> tuple[np.ndarray, np.ndarray]:
    """(places, scores) of the vectors that reach the bar; lists beyond the essential ones are probed for those that still can."""
    chosen = order[:essential]
    places, scores = np.arange(lists.shape[1]), query[chosen] @ lists[chosen]
    while essential < len(order):
        alive = scores + most[order[essential:]].sum() >= bar
        places, scores = places[alive], scores[alive]
        more = order[essential:essential + max(4, len(order) // 8)]
        scores = scores + query[more] @ lists[np.ix_(more, places)]
        essential += len(more)
    alive = scores >= bar
    return places[alive], scores[alive]


def _search(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            dims, query_ids, queries, ids, lists = (batch[c][row].as_py() for c in (
                "dims", "query_ids", "query_lists", "ids", "lists"))
            query_ids, ids = np.frombuffer(query_ids, "<i8"), np.frombuffer(ids, "<i8")
            queries = np.frombuffer(queries).reshape(dims, len(query_ids)).T
            lists = np.frombuffer(lists).reshape(dims, len(ids))
            found = []
            for key, query in zip(query_ids, queries, strict=True):
                # as many more than asked for as there are rows in which the query may find itself
                most = k + int((ids == key).sum())
                places, scores = max_score(query, lists, ids, most) if dims else (np.arange(len(ids)), np.zeros(len(ids)))
                others = ids[places] != key
                found.append((np.full(others.sum(), key), ids[places][others], scores[others].astype(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)],
                                             names=["query_id", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int,
                    block_rows: int = BLOCK_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """The k vectors with the highest score for every query: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding. A query never finds its own id. Rows
    with a null id and vectors that are null or hold null or non-finite components
    take no part; only vectors of the query's length are candidates; ties go to
    the smaller vec_id; repeated rows of ``vectors`` count as often as they occur,
    those of ``queries`` once.
    """
    spark = vectors.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    of = ["vec_id", "embedding"]
    held = vectors.select(of).mapInArrow(partial(_blocks, rows=block_rows), BLOCK_SCHEMA) \
        .withColumn("shard", F.pmod(F.xxhash64("ids"), F.lit(parts)))
    asked = queries.select(of).distinct().mapInArrow(partial(_blocks, rows=query_rows), BLOCK_SCHEMA) \
        .select("dims", F.col("ids").alias("query_ids"), F.col("lists").alias("query_lists"),
                F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("shard"))
    # queries are copied to every shard, so they are far larger than their table and must never be broadcast
    best = asked.hint("merge").join(held, ["shard", "dims"]).mapInArrow(partial(_search, k=k), BEST_SCHEMA)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
