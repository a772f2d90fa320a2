"""Short fingerprints of texts that tell how much two texts have in common.

A text's anchors are its closed syncmers: the runs of K characters whose smallest
inner run of S characters, by hash, is the first or the last one. Whether a run is
an anchor depends on nothing but the run itself, so that a passage has the same
anchors in every text that holds it, whatever stands around it.

A fingerprint keeps the ANCHORS anchors with the smallest hashes, in text order. Two
texts are alike as far as their fingerprints share anchors in the same order;
common runs that unrelated texts have by chance come in any order and count little.
A run that repeats is a new anchor each time, so that repeated lines weigh as much as
others of their length.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.batches import slices
from churnwise.llm.words import mix, ngram_hashes

K, S = 12, 5
ANCHORS = 64  # in a fingerprint at most; a text with fewer keeps all
_DIGITS = 8  # hexadecimal, for each anchor


def syncmers(characters: np.ndarray) -> np.ndarray:
    """Places at which a closed syncmer begins."""
    inner = ngram_hashes(characters, S)
    runs = len(characters) - K + 1
    if runs <= 0:
        return np.empty(0, np.int64)
    last = K - S
    between = inner[1:1 + runs]
    for place in range(2, last):
        between = np.minimum(between, inner[place:place + runs])
    return np.flatnonzero(np.minimum(inner[:runs], inner[last:last + runs]) <= between)


def fingerprint(text: str) -> str:
    """The text's anchors as hexadecimal numbers in text order; empty for an empty text.

    A text without any closed syncmer has one anchor for all of it.
    """
    characters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    if not len(characters):
        return ""
    starts = syncmers(characters)
    if len(starts):
        anchors = np.zeros(len(starts), np.uint64)
        for place in range(K):
            anchors = anchors * np.uint64(0x9E3779B97F4A7C15) + characters[starts + place]
        order = np.argsort(anchors, kind="stable")
        ranked = anchors[order]
        repeats = np.empty(len(starts), np.uint64)
        repeats[order] = np.arange(len(starts)) - np.searchsorted(ranked, ranked)
        anchors = mix(mix(anchors) + repeats)
    else:
        anchors = ngram_hashes(characters, len(characters))
    distinct, first = np.unique(anchors >> np.uint64(64 - 4 * _DIGITS), return_index=True)
    kept = np.argsort(first[:ANCHORS])
    return distinct[:ANCHORS][kept].astype(">u4").tobytes().hex()


def likeness(one: str, other: str) -> float:
    """About the share of two texts that they have in common, from 0 to 1, by their fingerprints."""
    if one == other:
        return 1.0
    mine, theirs = ([f[i:i + _DIGITS] for i in range(0, len(f), _DIGITS)] for f in (one, other))
    shared = set(mine) & set(theirs)
    if not shared:
        return 0.0
    # of greater anchors one fingerprint may lack some that its text has
    smallest = set(sorted(set(mine) | set(theirs))[:ANCHORS])
    places = {anchor: i for i, anchor in enumerate(theirs)}
    ends: list[int] = []  # of the growing sequences of places, by length
    for place in (places[anchor] for anchor in mine if anchor in shared and anchor in smallest):
        at = bisect_left(ends, place)
        ends[at:at + 1] = [place]
    return 2 * len(ends) / (len(smallest) + len(ends))


def _describe(batches: Iterable[pa.RecordBatch], of: dict[str, str]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        kept = [name for name in batch.schema.names if name not in of]
        found = [pa.array([fingerprint(text or "") for text in batch[column].to_pylist()], pa.string()) for column in of]
        yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), *found], names=[*kept, *of.values()])


def fingerprints(texts: DataFrame, of: dict[str, str]) -> DataFrame:
    """The table with its text columns replaced by their fingerprints, under the names that ``of`` gives them.

    A null text counts as empty; all rows and other columns stay as they are.
    """
    kept = [field for field in texts.schema.fields if field.name not in of]
    out = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), *(f"`{name}` string" for name in of.values())])
    return texts.mapInArrow(partial(_describe, of=of), out)


def _compare(batches: Iterable[pa.RecordBatch], pairs: dict[str, tuple[str, str]]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = [pa.array([likeness(one or "", other or "") for one, other in
                           zip(batch[a].to_pylist(), batch[b].to_pylist(), strict=True)], pa.float64()) for a, b in pairs.values()]
        yield pa.RecordBatch.from_arrays([*batch.columns, *found], names=[*batch.schema.names, *pairs])


def with_likeness(table: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Adds a column for each pair of fingerprint columns: how much their texts have in common."""
    out = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema.fields), *(f"`{p}` double" for p in pairs)])
    return table.select(*(F.col(f"`{name}`") for name in table.columns)).mapInArrow(partial(_compare, pairs=pairs), out)
