"""Ranked word search over documents with a length-stratified index.

A document's normaliser m grows with its length and is a whole number, so that
many documents share one. The index groups documents by m into strata, and a term's
documents in a stratum by how often they hold it (tf). All documents of such a group
gain the same score from the term, which is therefore computed once for the group.

The greatest tf of each term bounds what a stratum can give to a query. Strata are
visited from the highest bound down, until the bound falls below the k-th best score.

The index is a table with the documents of each term, block by block, and a table of
term frequencies. A search reads the rows of its own terms only, searches each block by
itself and merges the best of all blocks.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.llm.batches import slices, utf8_texts
from churnwise.workspace import stored

LENGTH_SHARE = 25  # percent of the normaliser that depends on a document's length
BLOCK_DOCS = 16_384  # of which 16-bit numbers can name each
BLOCK_TERMS = 1_000_000  # with repeats
HELD_TERMS = 500_000  # counted in a task before they are passed on
QUERY_BYTES = 64 << 20  # of query terms that go to every executor; more of them are searched in turn

#: Letters A-Z in lower case, digits and everything beyond ASCII make up terms.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))

COUNT_SCHEMA = "term binary, documents long, terms long"
#: A term's documents by stratum, then falling tf. The row of the empty term has the ids and normalisers of all documents.
BLOCK_SCHEMA = "block long, term binary, places binary, tfs binary"


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in their order."""
    return text.translate(_FOLD).split()


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents hold each term; the row without a term has the documents with terms and all their terms."""
    found_in, docs, total = Counter(), 0, 0

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([None, *found_in], pa.binary()), pa.array([docs, *found_in.values()], pa.int64()),
             pa.array([total, *[0] * len(found_in)], pa.int64())], names=["term", "documents", "terms"])

    for batch in slices(batches):
        for text in utf8_texts(batch["text"]):
            if found := terms(text):
                docs, total = docs + 1, total + len(found)
                found_in.update(set(found))
        if len(found_in) > HELD_TERMS:
            yield counted()
            found_in, docs, total = Counter(), 0, 0
    yield counted()


def _block(docs: list[tuple[int, int, np.ndarray]], words: list[bytes]) -> Iterator[pa.RecordBatch]:
    """The rows of one block of documents (normaliser, id, numbers of its terms)."""
    docs.sort(key=lambda doc: doc[:2])
    normalisers, ids = (np.array(column, np.int64) for column in list(zip(*docs, strict=True))[:2])
    stratum = np.unique(normalisers, return_inverse=True)[1]
    owners = np.repeat(np.arange(len(docs)), [len(found) for _, _, found in docs])
    pairs, tfs = np.unique(np.concatenate([found for _, _, found in docs]).astype(np.int64) * len(docs) + owners,
                           return_counts=True)
    term, place = np.divmod(pairs, len(docs))
    order = np.lexsort((-tfs, term * len(docs) + stratum[place]))
    starts = np.searchsorted(term, np.arange(len(words) + 1))
    name = xxhash.xxh3_64_intdigest(ids.tobytes()) >> 1

    def lists(values: np.ndarray) -> pa.Array:
        offsets = (starts * values.itemsize).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(values.tobytes())])

    names = [field.split()[0] for field in BLOCK_SCHEMA.split(", ")]
    yield pa.RecordBatch.from_arrays([pa.array([name], pa.int64()), *(pa.array([value], pa.binary()) for value in (
        b"", ids.tobytes(), normalisers.tobytes()))], names=names)
    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(words), name, np.int64)), pa.array(words, pa.binary()),
                                      lists(place[order].astype(np.int16)), lists(tfs[order].astype(np.int32))], names=names)


def _index(batches: Iterable[pa.RecordBatch], documents: int, all_terms: int) -> Iterator[pa.RecordBatch]:
    docs, numbers, size = [], defaultdict(count().__next__), 0
    for batch in slices(batches):
        for key, text in zip(batch["doc_id"].to_pylist(), utf8_texts(batch["text"]), strict=True):
            if found := terms(text):
                m = 100 - LENGTH_SHARE + LENGTH_SHARE * len(found) * documents // all_terms
                docs.append((m, key, np.fromiter(map(numbers.__getitem__, found), np.int32, len(found))))
                size += len(found)
            if len(docs) >= BLOCK_DOCS or size >= BLOCK_TERMS:
                yield from _block(docs, list(numbers))
                docs, numbers, size = [], defaultdict(count().__next__), 0
    if docs:
        yield from _block(docs, list(numbers))


def build_index(docs: DataFrame, folder: str) -> None:
    """Index every whole ``text`` below ``folder``, a new folder on shared storage.

    Documents with null texts or without terms are never found. Rows without a
    doc_id count in the statistics but are not found either. Repeated rows are
    documents of their own; other columns are ignored.
    """
    spark = docs.sparkSession
    docs.select("text").mapInArrow(_count, COUNT_SCHEMA).groupBy("term").agg(
        F.sum("documents").alias("documents"), F.sum("terms").alias("terms")).write.parquet(f"{folder}/terms")
    documents, all_terms = _totals(spark, folder)
    docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        partial(_index, documents=documents, all_terms=all_terms),
        BLOCK_SCHEMA).write.parquet(f"{folder}/blocks")


def _totals(spark: SparkSession, folder: str) -> tuple[int, int]:
    """(documents with terms, all their terms)"""
    row = spark.read.parquet(f"{folder}/terms").where("term IS NULL").first()
    return (row["documents"], row["terms"]) if row else (0, 0)


def _query_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        yield pa.RecordBatch.from_arrays([batch["item_id"], pa.array([terms(t) for t in utf8_texts(batch["text"])], pa.list_(pa.binary()))],
                                         names=["item_id", "terms"])


def best_of_block(block: dict[str, np.ndarray], found: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, scores) of the k best documents of a block for the given terms of it, ties to the smaller id."""
    first, last = block["term_runs"][found], block["term_runs"][found + 1]
    sizes = last - first
    runs = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
    strata, tfs = block["run_strata"][runs], block["run_tfs"][runs].astype(np.int64)
    owners = np.repeat(np.arange(len(found)), sizes)
    impacts = weights[owners] * (1_000_000_000 * tfs // (1000 * tfs + 12 * block["normalisers"][strata]))
    most = np.r_[True, (strata[1:] != strata[:-1]) | (owners[1:] != owners[:-1])]  # a stratum's greatest tf comes first
    bounds = np.zeros(len(block["normalisers"]), np.int64)
    np.add.at(bounds, strata[most], impacts[most])
    visits = np.argsort(-bounds, kind="stable")
    turn = np.empty(len(visits), np.int64)
    turn[visits] = np.arange(len(visits))
    order = np.argsort(turn[strata], kind="stable")
    runs, impacts, ends = runs[order], impacts[order], np.searchsorted(turn[strata][order], np.arange(len(visits) + 1))
    scores, bar, done, step = np.zeros(len(block["ids"]), np.int64), 1, 0, 4
    while done < len(visits) and bounds[visits[done]] >= bar:
        part = slice(ends[done], ends[min(done + step, len(visits))])
        starts, lengths = block["run_starts"][runs[part]], block["run_starts"][runs[part] + 1] - block["run_starts"][runs[part]]
        places = np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
        np.add.at(scores, block["places"][places], np.repeat(impacts[part], lengths))
        if len(scores) >= k:
            bar = max(bar, int(np.partition(scores, -k)[-k]))
        done, step = done + step, 2 * step
    good = np.flatnonzero(scores >= bar)
    good = good[np.lexsort((block["ids"][good], -scores[good]))[:k]]
    return good, scores[good]


def _loaded(rows: list[tuple[bytes, bytes, bytes]]) -> dict[str, np.ndarray]:
    """A block's runs of documents with equal term, stratum and tf, from its rows (term, places, tfs)."""
    _, ids, of_docs = rows[0]
    normalisers, stratum = np.unique(np.frombuffer(of_docs, np.int64), return_inverse=True)
    places, tfs = (np.frombuffer(b"".join(row[column] for row in rows[1:]), kind) for column, kind in ((1, np.int16), (2, np.int32)))
    ends = np.cumsum([len(row[2]) // 4 for row in rows[1:]])
    owners = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    groups = owners * len(normalisers) + stratum[places]
    starts = np.flatnonzero(np.r_[True, (groups[1:] != groups[:-1]) | (tfs[1:] != tfs[:-1])])
    return {"ids": np.frombuffer(ids, np.int64), "normalisers": normalisers, "places": places, "run_tfs": tfs[starts],
            "run_strata": stratum[places[starts]], "run_starts": np.r_[starts, len(places)],
            "term_runs": np.searchsorted(owners[starts], np.arange(len(ends) + 1))}


def _search(batches: Iterable[pa.RecordBatch], queries, k: int) -> Iterator[pa.RecordBatch]:
    """The best documents of each block for each query; rows come sorted by block and term."""
    def best(rows: list[tuple[bytes, bytes, bytes]]) -> Iterator[pa.RecordBatch]:
        if len(rows) < 2:
            return
        block, number, results = _loaded(rows), {term: i for i, (term, _, _) in enumerate(rows[1:])}, []
        for item, weights in queries.value.items():
            known = [(number[term], weight) for term, weight in weights if term in number]
            if known:
                found, scores = best_of_block(block, *np.array(known, np.int64).T, k)
                results.append((np.full(len(found), item), block["ids"][found], scores))
        if results:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*results, strict=True)],
                                             names=["item_id", "doc_id", "score"])

    name, rows = None, []
    for batch in slices(batches, 4096):
        for block, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if block != name:
                yield from best(rows)
                name, rows = block, []
            rows.append(tuple(row))
    yield from best(rows)


def search_index(spark: SparkSession, folder: str, items: DataFrame, k: int) -> DataFrame:
    """The k documents with the highest positive scores for every item: item_id, rank, doc_id, score.

    Equal scores rank by ascending doc_id. Items without a known term, null texts
    included, and rows without an item_id find nothing. Repeated rows of ``items``
    count once; different texts of one item_id are one query.
    """
    documents, _ = _totals(spark, folder)
    frequency = spark.read.parquet(f"{folder}/terms").where("term IS NOT NULL").select("term", "documents")
    wanted = items.where("item_id IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct() \
        .mapInArrow(_query_terms, "item_id long, terms array<binary>")
    weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.col("documents") + 1))).cast("long")
    weighted = wanted.select("item_id", F.explode("terms").alias("term")).groupBy("item_id", "term").count() \
        .join(frequency, "term").select("item_id", "term", (weight * F.col("count")).alias("weight"))
    weighted = stored(weighted, "query-terms")
    size = weighted.agg(F.sum(F.length("term") + 32)).first()[0] or 0
    parts = max(1, -(-size // QUERY_BYTES))
    blocks, found = spark.read.parquet(f"{folder}/blocks"), spark.createDataFrame([], "item_id long, doc_id long, score long")
    for part in range(parts):
        asked = weighted.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)
        queries: dict[int, list[tuple[bytes, int]]] = {}
        for item, term, weight in asked.collect():  # QUERY_BYTES at most, but for a single greater text
            queries.setdefault(item, []).append((bytes(term), weight))
        wanted = asked.select("term").union(spark.range(1).select(F.lit(b"").alias("term"))).distinct()
        found = found.union(blocks.join(wanted, "term", "left_semi").select("block", "term", "places", "tfs")
                            .repartition("block").sortWithinPartitions("block", "term").mapInArrow(
            partial(_search, queries=spark.sparkContext.broadcast(queries), k=k), found.schema))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("item_id", "rank", "doc_id", "score")
