"""Finding benchmark items inside training documents.

The benchmark becomes a small BM25 index, and every passage of every document is a
query against it. An item is a candidate where the passage scores at least a fixed
part of what the item's own text scores. Block-max WAND keeps that cheap:

* An item's essential terms are its most telling ones. The others cannot reach the
  item's threshold, so only passages with enough essential terms are scored.
* Items lie in blocks that know the highest score each term can give in them. A
  block is opened only if the passage's terms can reach its lowest threshold.

A candidate counts once enough of its word runs are found in the document: of the
question and of the answer where the benchmark names answers, else of the whole item.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.batches import slices
from churnwise.workspace import stored

K1, B = 1.2, 0.75
SCORE_SHARE = 0.6  # of an item's own score
ESSENTIAL_SHARE = 0.7  # of an item's own score that its essential terms make up; over 1 - SCORE_SHARE
OVERLAP = 0.6  # of the word runs of question and answer, or of an item without an answer
RUN_WORDS = 3
BLOCK_ITEMS = 32
SHARD_ITEMS = 20_000  # in one index; a larger benchmark is searched index by index

_TO_SPACE = bytes(32 if chr(b) in string.punctuation else b for b in range(256))
LEAK_SCHEMA = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def words(text: str) -> list[bytes]:
    """Lower-case words without ASCII punctuation, in UTF-8."""
    return text.lower().encode().translate(_TO_SPACE).split()


def runs(tokens: list[bytes], size: int) -> set[tuple[bytes, ...]]:
    return {tuple(tokens[i:i + size]) for i in range(len(tokens) - size + 1)} if size else set()


def overlap(part: list[bytes], passage: list[bytes]) -> float:
    """The share of a part's runs of three words, or of all its words if it has fewer, in a passage; 1 for no words."""
    wanted = runs(part, min(RUN_WORDS, len(part)))
    return len(wanted & runs(passage, min(RUN_WORDS, len(part)))) / len(wanted) if wanted else 1.0


@dataclass
class Statistics:
    """What scores depend on, of all benchmark items that have words."""

    items: int
    mean_words: float
    most_words: int
    frequency: dict[bytes, int]  # items that hold a term


class BenchmarkIndex:
    """Inverted index of benchmark items with block maxima and thresholds.

    ``whole`` describes the whole benchmark if the items are only a part of it.
    """

    def __init__(self, items: list[tuple[int, str, str]], whole: Statistics | None = None):
        texts = [(key, words(question), words(answer)) for key, question, answer in items]
        texts = sorted((t for t in texts if t[1] or t[2]), key=lambda t: len(t[1]) + len(t[2]))
        self.ids = [key for key, _, _ in texts]
        self.parts = [(question, answer) for _, question, answer in texts]
        counts = [Counter(question + answer) for _, question, answer in texts]
        lengths = np.array([sum(c.values()) for c in counts], dtype=float)
        found_in = Counter(term for c in counts for term in c)
        whole = whole or Statistics(len(texts), float(lengths.mean()), int(lengths.max()), found_in)
        self.longest, frequency = whole.most_words, whole.frequency
        self.terms = {term: i for i, term in enumerate(found_in)}
        postings: list[list[tuple[int, float]]] = [[] for _ in self.terms]
        essential: list[list[tuple[int, float]]] = [[] for _ in self.terms]
        self.thresholds, self.least_essential = np.zeros(len(texts)), np.zeros(len(texts))
        for i, found in enumerate(counts):
            norm = K1 * (1 - B + B * lengths[i] / whole.mean_words)
            scores = sorted((math.log1p((whole.items - frequency[t] + 0.5) / (frequency[t] + 0.5)) * n * (K1 + 1)
                             / (n + norm), self.terms[t]) for t, n in found.items())
            own = sum(score for score, _ in scores)
            self.thresholds[i] = SCORE_SHARE * own
            telling = 0.0
            for score, term in reversed(scores):
                postings[term].append((i, score))
                if telling < ESSENTIAL_SHARE * own:
                    essential[term].append((i, score))
                    telling += score
            self.least_essential[i] = self.thresholds[i] - (own - telling)
        self.starts, self.items, self.scores = self._lists(postings)
        self.essential = self._lists(essential)
        blocks = -(-len(texts) // BLOCK_ITEMS)
        self.block_best = np.zeros((len(self.terms), blocks), dtype=np.float32)
        np.maximum.at(self.block_best, (np.repeat(np.arange(len(postings)), np.diff(self.starts)),
                                        self.items // BLOCK_ITEMS), self.scores)
        self.block_least = np.array([self.thresholds[b * BLOCK_ITEMS:(b + 1) * BLOCK_ITEMS].min() for b in range(blocks)])

    @staticmethod
    def _lists(postings: list[list[tuple[int, float]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start of each term's list, items, scores)"""
        return (np.r_[0, np.cumsum([len(p) for p in postings])].astype(np.int64),
                np.array([i for p in postings for i, _ in p], dtype=np.int64),
                np.array([score for p in postings for _, score in p]))

    def candidates(self, terms: np.ndarray) -> list[tuple[int, float]]:
        """(item, score) of the items whose threshold a passage with these distinct terms reaches."""
        open_blocks = self.block_best[terms].sum(axis=0) * (1 + 1e-5) >= self.block_least
        if not open_blocks.any():
            return []
        places = np.concatenate([np.arange(self.starts[t], self.starts[t + 1]) for t in terms])
        places = places[open_blocks[self.items[places] // BLOCK_ITEMS]]
        scores = np.bincount(self.items[places], self.scores[places], minlength=len(self.ids))
        return [(int(i), float(scores[i])) for i in np.flatnonzero(scores >= self.thresholds * (1 - 1e-9))]

    def promising_passages(self, terms: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Passages, named by the first of their two cells, with enough essential terms of some item."""
        starts, items, scores = self.essential
        known = terms >= 0
        terms, cells = terms[known], cells[known]
        sizes = starts[terms + 1] - starts[terms]
        places = np.arange(sizes.sum()) + np.repeat(starts[terms] - np.cumsum(sizes) + sizes, sizes)
        found, cells = items[places], np.repeat(cells, sizes)
        pairs, which = np.unique(np.concatenate([cells, cells - 1]) * len(self.ids) + np.tile(found, 2), return_inverse=True)
        reached = np.bincount(which, np.tile(scores[places], 2), minlength=len(pairs))
        enough = reached * (1 + 1e-9) >= self.least_essential[pairs % len(self.ids)]
        return np.unique(pairs[enough] // len(self.ids))

    def leaks(self, texts: list[str]) -> list[list[tuple[int, float, float, float]]]:
        """For each document (item id, best score, question overlap, answer overlap) of the items found in it."""
        tokens = [words(text) for text in texts]
        sizes = np.array([len(t) for t in tokens])
        # A passage is two cells, twice the longest item, and overlaps the next by half, so that each item lies in
        # one as a whole. An empty cell stands before and after the cells of each document.
        cells = -(-sizes // self.longest) + 2
        firsts = np.cumsum(cells) - cells + 1
        terms = np.fromiter(map(self.terms.get, chain.from_iterable(tokens), repeat(-1)), np.int64, sizes.sum())
        inside = np.arange(len(terms)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        found: list[dict[int, tuple[float, float, float]]] = [{} for _ in texts]
        for passage in self.promising_passages(terms, np.repeat(firsts, sizes) + inside // self.longest):
            doc = int(np.searchsorted(firsts - 1, passage, side="right")) - 1
            start = max(0, int(passage - firsts[doc])) * self.longest
            passage_tokens = tokens[doc][start:start + 2 * self.longest]
            for item, score in self.candidates(np.array(sorted({self.terms[t] for t in passage_tokens if t in self.terms}))):
                question, answer = (overlap(part, passage_tokens) for part in self.parts[item])
                if min(question, answer) >= OVERLAP and score > found[doc].get(item, (0.0,))[0]:
                    found[doc][item] = score, question, answer
        return [[(self.ids[item], *scores) for item, scores in items.items()] for items in found]


def _find(batches: Iterable[pa.RecordBatch], index) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        leaks = index.value.leaks([text or "" for text in batch["text"].to_pylist()])
        rows = [(doc, *leak) for doc, found in zip(batch["doc_id"].to_pylist(), leaks, strict=True) for leak in found]
        if rows:
            kinds = [pa.int64()] * 2 + [pa.float64()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows), kinds, strict=True)],
                                             names=[field.split()[0] for field in LEAK_SCHEMA.split(", ")])


def _item_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = [words(q) + words(a) for q, a in zip(batch["text"].to_pylist(), batch["answer"].to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch["shard"], pa.array(map(len, texts), pa.int64()), pa.array([list(set(t)) for t in texts], pa.list_(pa.binary()))],
            names=["shard", "n_words", "terms"])


def _indexes(benchmark: DataFrame, shard_items: int) -> Iterator[BenchmarkIndex]:
    """Indexes of at most about ``shard_items`` items each, which score as one index of all items would."""
    answer = F.coalesce("answer", F.lit("")) if "answer" in benchmark.columns else F.lit("")
    items = benchmark.where("item_id IS NOT NULL")
    shards = -(-items.count() // shard_items)
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"),
                         answer.alias("answer"), F.pmod(F.xxhash64("item_id"), F.lit(max(1, shards))).alias("shard"))
    if shards > 1:
        counted = items.mapInArrow(_item_terms, "shard long, n_words long, terms array<binary>").where("n_words > 0")
        sizes = counted.agg(F.count("*"), F.avg("n_words"), F.max("n_words")).first()
        frequency = stored(counted.select("shard", F.explode("terms").alias("term")).groupBy("term").agg(
            F.count("*").alias("items"), F.collect_set("shard").alias("shards")), "benchmark-terms")
    for shard in range(shards):
        parts = [tuple(row) for row in items.where(F.col("shard") == shard).drop("shard").collect()]
        if any(words(q) or words(a) for _, q, a in parts):
            yield BenchmarkIndex(parts, Statistics(*sizes, {
                bytes(row["term"]): row["items"] for row in frequency.where(F.array_contains("shards", F.lit(shard).cast("long")))
                .select("term", "items").collect()}) if shards > 1 else None)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, shard_items: int = SHARD_ITEMS) -> DataFrame:
    """doc_id and item_id of every benchmark item found in a whole ``text``, with its score and overlaps.

    ``benchmark`` has item_id and text, which is the question if there is a column
    ``answer`` too. Null texts and ids of items count for nothing; documents with a
    null id are searched as well; repeated rows give repeated results; other
    columns are ignored.
    """
    spark = docs.sparkSession
    searched = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = spark.createDataFrame([], LEAK_SCHEMA)
    for index in _indexes(benchmark, shard_items):
        found = found.union(searched.mapInArrow(
            partial(_find, index=spark.sparkContext.broadcast(index)), LEAK_SCHEMA))
    return found


def _clean(batches: Iterable[pa.RecordBatch], index) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        leaks = index.value.leaks([text or "" for text in batch["text"].to_pylist()])
        yield batch.filter(pa.array([not found for found in leaks], pa.bool_()))


def without_leaks(docs: DataFrame, benchmark: DataFrame, shard_items: int = SHARD_ITEMS) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found, with all their columns."""
    for index in _indexes(benchmark, shard_items):
        docs = docs.mapInArrow(partial(_clean, index=docs.sparkSession.sparkContext.broadcast(index)), docs.schema)
    return docs
