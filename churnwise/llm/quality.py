"""Choosing training documents by importance resampling.

Two generative models over hashed n-grams, one of target text (labelled good and
not toxic) and one of raw text (all labelled documents), give every document an
importance: the log ratio of its probabilities. Adding Gumbel noise to it and
taking the k largest sums draws k documents without replacement in proportion to
their importance. k is the number of documents on the good side of a cut that
separates labelled good from labelled bad documents best.

The models and the cut are fitted on a bounded sample of labelled documents; every document of
the corpus is weighed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.batches import slices, utf8_texts
from churnwise.llm.words import mix, ngram_hashes, word_hashes

LABELLED_ROWS = 50_000  # labelled documents that the models are fitted on, at most
BUCKETS = 1 << 20
ORDERS = (1,)  # n of the n-grams; longer ones blur single words that decide a document
PRIOR = 0.25  # occurrences added to both models in every bucket
GOOD_WEIGHT = 3.0  # losing a share of the good documents counts as much as keeping three times it of the bad
HELD_OUT = 5  # one in so many labelled documents sets the cut instead of the models
SEED = 17


def _features(text: bytes, orders: tuple[int, ...], buckets: int) -> np.ndarray:
    words = word_hashes(text)
    return np.concatenate([ngram_hashes(words, n) % np.uint64(buckets) for n in orders]).astype(np.int64)


def _count(batches: Iterable[pa.RecordBatch], orders: tuple[int, ...], buckets: int) -> Iterator[pa.RecordBatch]:
    counts = {True: np.zeros(buckets, np.int64), False: np.zeros(buckets, np.int64)}
    for batch in slices(batches):
        for good in counts:
            texts = utf8_texts(batch.filter(pc.equal(batch["good"], good))["text"])
            if texts:
                features = np.concatenate([_features(text, orders, buckets) for text in texts])
                np.add.at(counts[good], features, 1)
    for good, found in counts.items():
        there = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(there), good)), pa.array(there), pa.array(found[there])],
                                         names=["good", "bucket", "n"])


@dataclass
class ImportanceModel:
    """Log ratio of the target and the raw probability for each bucket of n-grams."""

    ratios: np.ndarray
    orders: tuple[int, ...]
    cut: float = 0.0

    def weigh(self, text: bytes) -> float:
        return float(self.ratios[_features(text, self.orders, len(self.ratios))].sum()) if text else 0.0


def _cut_between(good: np.ndarray, bad: np.ndarray) -> float:
    """The weight from which documents are kept, by the labelled documents on either side."""
    if not len(good) or not len(bad):
        return float("-inf")
    cuts = np.unique(np.concatenate([good, bad]))
    kept = 1 - np.searchsorted(np.sort(good), cuts) / len(good)
    dropped = np.searchsorted(np.sort(bad), cuts) / len(bad)
    best = int(np.argmax(GOOD_WEIGHT * kept + dropped))
    return float(cuts[best] + cuts[max(0, best - 1)]) / 2


def _weigh_labelled(batches: Iterable[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        weights = [model.value.weigh(text) for text in utf8_texts(batch["text"])]
        yield pa.RecordBatch.from_arrays([batch["good"], pa.array(weights, pa.float64())], names=["good", "weight"])


def fit_importance(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS,
                   orders: tuple[int, ...] = ORDERS, buckets: int = BUCKETS) -> ImportanceModel:
    """Fit on at most about ``labelled_rows`` documents with a label, chosen by a hash of their id.

    ``labels`` has doc_id, quality and toxic; good is quality 1 and toxic 0, a row
    with a null among them is left out. Without good or without bad documents the
    model keeps everything.
    """
    spark = docs.sparkSession
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL AND toxic IS NOT NULL") \
        .groupBy("doc_id").agg(F.min((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    share = min(1.0, labelled_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    # the sample is bounded by labelled_rows, so it can go to every executor
    labelled = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id") \
        .select("text", "good", (F.pmod(F.xxhash64("doc_id", F.lit("cut")), F.lit(HELD_OUT)) == 0).alias("held_out"))
    counts = np.zeros((2, buckets))
    found = labelled.where("NOT held_out").mapInArrow(partial(_count, orders=orders, buckets=buckets), "good boolean, bucket long, n long") \
        .groupBy("good", "bucket").agg(F.sum("n").alias("n")).toArrow()
    counts[found["good"].to_numpy().astype(int), found["bucket"].to_numpy()] = found["n"].to_numpy()
    target, raw = counts[1], counts.sum(axis=0)
    expected = raw * (target.sum() / max(1.0, raw.sum()))
    model = ImportanceModel(np.log((target + PRIOR) / (expected + PRIOR)).astype(np.float32), orders)
    shared = spark.sparkContext.broadcast(model)
    weights = labelled.where("held_out").mapInArrow(partial(_weigh_labelled, model=shared), "good boolean, weight double").toArrow()
    good, weight = weights["good"].to_numpy().astype(bool), weights["weight"].to_numpy()
    model.cut = _cut_between(weight[good], weight[~good])
    return model


def gumbel(doc_ids: np.ndarray, seed: int = SEED) -> np.ndarray:
    """Standard Gumbel noise that depends on the id and the seed alone."""
    drawn = mix(mix(doc_ids.astype(np.int64).view(np.uint64) + np.uint64(seed)))
    return -np.log(-np.log((drawn >> np.uint64(12)).astype(np.float64) / 2 ** 52 + 2.0 ** -54))


def _importance(batch: pa.RecordBatch, model) -> tuple[np.ndarray, np.ndarray]:
    weights = np.array([model.value.weigh(text) for text in utf8_texts(batch["text"])], dtype=np.float64)
    ids = batch["doc_id"].cast(pa.int64()).fill_null(-1).to_numpy(zero_copy_only=False)
    return weights, weights + gumbel(ids)


def _weigh(batches: Iterable[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        weights, keys = _importance(batch, model)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(weights), pa.array(keys)],
                                         names=["doc_id", "log_weight", "sampling_key"])


def kth_largest(values: DataFrame, column: str, k: int, bins: int = 4096) -> float:
    """The k-th largest value, found by counting in ever narrower ranges."""
    if k <= 0:
        return float("inf")
    low, high = values.agg(F.min(column), F.max(column)).first()
    if low is None:
        return float("inf")
    above = 0
    while low < high:
        width = (high - low) / bins
        if width == 0 or low + width == low:
            break
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        ranges = values.where(F.col(column).between(low, high)).groupBy(place.alias("place")).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect()
        for r in sorted(ranges, key=lambda r: -r["place"]):
            if above + r["n"] >= k:
                low, high = r["low"], r["high"]
                break
            above += r["n"]
    return float(low)


def resample(docs: DataFrame, model: ImportanceModel, folder: str) -> tuple[DataFrame, float]:
    """Weigh every whole ``text`` and draw the documents to keep.

    Returns (doc_id, log_weight, sampling_key) of the documents drawn, and the
    smallest key among them. ``folder`` is a new folder on shared storage for the
    weights. A null or empty text weighs 0, as much in either model; equal rows
    share their fate; an empty table gives no rows.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        partial(_weigh, model=shared), "doc_id long, log_weight double, sampling_key double").write.parquet(folder)
    weighed = spark.read.parquet(folder)
    least = kth_largest(weighed, "sampling_key", weighed.where(F.col("log_weight") >= model.cut).count())
    return weighed.where(F.col("sampling_key") >= least), least


def _keep(batches: Iterable[pa.RecordBatch], model, least: float) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        yield batch.filter(pa.array(_importance(batch, model)[1] >= least))


def keep_resampled(docs: DataFrame, model: ImportanceModel, folder: str) -> DataFrame:
    """The rows of ``docs`` that ``resample`` draws, with all their columns, without shuffling texts."""
    least = resample(docs, model, folder)[1]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(partial(_keep, model=shared, least=least), docs.schema)
