"""Exact similarity join of documents by the Jaccard distance of their word shingles.

Two documents link when their shingle sets overlap by at least 75% of their union.
The join narrows the corpus down to regions in which links can lie:

1. A document's set is cut to its smallest hashes. Any linked pair shares several
   of them, so a document with too few shared hashes is linked with nothing.
2. Of the shared hashes each document keeps the rarest. Linked documents still
   share one; what many documents have in common, like a licence text, no longer
   brings them together. Documents that share a kept hash form a region. Hashes
   that very many documents have are counted beforehand, while the sets are first
   made, so that their rows need not meet in one task.
3. A region too large for one task is split around pivots. Each document joins the
   cell of its nearest pivot and, by the triangle inequality, those other cells
   whose members can be within the linking distance. Cells are split again until
   they fit; what pivots cannot separate is compared block by block.
4. In a region, documents are compared with all others by counting common
   shingles, except those of a component that already spans half of the region:
   every link out of it is found from its other end.

Pivots alone cannot start the job: unrelated documents are all at distance 1 from
each other, so a pivot would tell nothing about most of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.batches import slices, utf8_texts
from churnwise.llm.components import connected_components
from churnwise.llm.words import ngram_hashes, word_hashes
from churnwise.workspace import fresh_folder

SHINGLE_WORDS = 5
LINK_PERCENT = 75
PREFIX_SHARE = 0.4  # of a document's hashes; must exceed 1 - LINK_PERCENT / 100
REGION_SHINGLES = 4_000_000  # in the documents of a region that one task joins
HELD_ROWS = 20_000  # of one hash, before it counts as the most frequent there is
COMMON_HERE = 3  # sets among a few hundred neighbouring ones, for their hash to be counted beforehand
COMMON_ROWS = 100  # of one hash, from which on they are spread over all tasks
COMMON_HASHES = 100_000  # counted beforehand, at most: each must have more than this part of all rows
PIVOTS = 8
PIVOT_LEVELS = 2
BROADCAST_ROWS = 2_000_000  # of three numbers each


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of five words, or of all its words if it has fewer."""
    words = word_hashes(text)
    return np.unique(ngram_hashes(words, min(SHINGLE_WORDS, len(words)))) if len(words) else words


def prefix_size(n: int) -> int:
    return min(n, int(np.ceil(PREFIX_SHARE * n)))


def least_common(n):
    """How many prefix hashes a document of n shingles shares with any it links to, at least.

    Of the two documents take the one whose prefix ends earlier, with m shingles:
    all that it shares up to there is in both prefixes, and at most (1 - t) m of its
    shingles are not shared. m is at least t n.
    """
    t = LINK_PERCENT / 100
    return F.greatest(F.lit(1), F.ceil((PREFIX_SHARE - (1 - t)) * t * n - 1e-9))


DESCRIBED_SCHEMA = "doc_id long, n_shingles long, set_id long, common array<struct<hash:long,sets:long>>"


def _describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and name of every set; the first of some neighbouring rows also tells which prefix hashes they share."""
    for batch in slices(batches):
        sets = [shingles(text) for text in utf8_texts(batch["text"])]
        names = [xxhash.xxh3_64_intdigest(s.tobytes()) if len(s) else 0 for s in sets]
        prefixes = {name: s[:prefix_size(len(s))] for name, s in zip(names, sets, strict=True)}
        hashes, counts = np.unique(np.concatenate(list(prefixes.values())), return_counts=True)
        common = counts >= COMMON_HERE
        pairs = pa.StructArray.from_arrays(
            [pa.array(hashes[common].view(np.int64)), pa.array(counts[common].astype(np.int64))], names=["hash", "sets"])
        ends = np.r_[0, np.full(len(sets), len(pairs))].astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
             pa.array(np.array(names, np.uint64).view(np.int64)), pa.ListArray.from_arrays(pa.array(ends), pairs)],
            names=["doc_id", "n_shingles", "set_id", "common"])


def _prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest hashes of each set, once for all its copies in a task."""
    seen = set()
    for batch in slices(batches):
        named = {xxhash.xxh3_64_intdigest(s.tobytes()): s for text in utf8_texts(batch["text"]) if len(s := shingles(text))}
        sets = [s for name, s in named.items() if name not in seen]
        if sets:
            sizes = [prefix_size(len(s)) for s in sets]
            names = np.array([name for name in named if name not in seen], np.uint64).view(np.int64)
            seen.update(named)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([s[:k] for s, k in zip(sets, sizes, strict=True)]).view(np.int64)),
                 pa.array(np.repeat(names, sizes)), pa.array(np.repeat([len(s) for s in sets], sizes).astype(np.int32))],
                names=["hash", "set_id", "n"])


SHARED_SCHEMA = "hash long, set_id long, n int, frequency int"


def _shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of hashes that several sets have, with their frequency; rows come sorted by hash and set.

    Where the frequency is known beforehand it is kept. Else the rows of one hash are
    held until the next begins, or until there are so many that the hash counts as
    most frequent.
    """
    held, hot, before = [np.empty(0, kind) for kind in (np.int64, np.int64, np.int32)], None, (None, None)

    def found(columns: list[np.ndarray], frequencies: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, frequencies.astype(np.int32))],
                                          names=["hash", "set_id", "n", "frequency"])

    def counted(columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if len(columns[0]):
            starts = np.flatnonzero(np.r_[True, columns[0][1:] != columns[0][:-1]])
            sizes = np.diff(np.r_[starts, len(columns[0])])
            frequency = np.repeat(sizes, sizes)
            several = frequency > 1
            if several.any():
                yield found([c[several] for c in columns], frequency[several])

    for batch in batches:
        *columns, known = [batch[c].to_numpy() for c in ("hash", "set_id", "n", "frequency")]
        if known.any():
            keys, sets = columns[:2]
            new = np.r_[(keys[0], sets[0]) != before, (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1])] & (known > 0)
            before = keys[-1], sets[-1]
            yield found([c[new] for c in columns], known[new])
            columns = [c[known == 0] for c in columns]
        if not len(columns[0]):
            continue
        if hot is not None:
            same = columns[0] == hot[0]
            new = same & (np.r_[hot[1], columns[1][:-1]] != columns[1])
            if new.any():
                yield found([c[new] for c in columns], np.full(new.sum(), HELD_ROWS))
            if same.all():
                hot = (hot[0], columns[1][-1])
                continue
            columns, hot = [c[~same] for c in columns], None
        columns = [np.concatenate(pair) for pair in zip(held, columns, strict=True)]
        new = np.r_[True, (columns[0][1:] != columns[0][:-1]) | (columns[1][1:] != columns[1][:-1])]
        columns = [c[new] for c in columns]
        last = int(np.searchsorted(columns[0], columns[0][-1])) if len(columns[0]) else 0
        yield from counted([c[:last] for c in columns])
        held = [c[last:] for c in columns]
        if len(held[0]) >= HELD_ROWS:
            yield found(held, np.full(len(held[0]), HELD_ROWS))
            hot, held = (held[0][0], held[1][-1]), [c[:0] for c in held]
    yield from counted(held)


def _hubs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each set linked with the first of its hash, or with a common hash itself; rows come sorted by hash and set."""
    key = hub = None
    for batch in batches:
        keys, sets, common = batch["hash"].to_numpy(), batch["set_id"].to_numpy(), batch["frequency"].to_numpy() > COMMON_ROWS
        if common.any():
            yield pa.RecordBatch.from_arrays([pa.array(sets[common]), pa.array(keys[common])], names=["set_id", "hub"])
            keys, sets = keys[~common], sets[~common]
        if not len(keys):
            continue
        starts = np.flatnonzero(np.r_[keys[0] != key, keys[1:] != keys[:-1]])
        firsts = sets[starts]
        group = np.searchsorted(starts, np.arange(len(keys)), side="right") - 1
        hubs = np.where(group >= 0, firsts[group] if len(starts) else 0, hub if hub is not None else 0)
        key, hub = keys[-1], hubs[-1]
        pairs = np.unique(np.stack([sets, hubs], axis=1)[sets != hubs], axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["set_id", "hub"])


def _common_hashes(described: DataFrame) -> DataFrame:
    """(hash, frequency) of hashes with a large part of all rows, of which there can be only COMMON_HASHES."""
    rows = described.agg(F.sum("n_shingles")).first()[0] or 0
    return described.select(F.explode("common").alias("of")).groupBy(F.col("of.hash").alias("hash")) \
        .agg(F.least(F.sum("of.sets"), F.lit(2**31 - 1)).cast("int").alias("frequency")) \
        .where(F.col("frequency") > max(COMMON_ROWS, rows // COMMON_HASHES))


def _dealt_by_hash(rows: DataFrame, is_common) -> DataFrame:
    """Rows of one hash together and sorted; those of common hashes spread by their sets."""
    return rows.repartition("hash", F.when(is_common, F.col("set_id"))).sortWithinPartitions("hash", "set_id")


def candidate_regions(docs: DataFrame, described: DataFrame) -> DataFrame:
    """(set_id, region) of the shingle sets that may be linked; linked sets are in one region."""
    rows = docs.select("text").mapInArrow(_prefixes, "hash long, set_id long, n int") \
        .join(F.broadcast(_common_hashes(described)), "hash", "left").fillna(0, ["frequency"])
    shared = _dealt_by_hash(rows, F.col("frequency") > 0).mapInArrow(_shared, SHARED_SCHEMA)
    # a document's own shared hashes: never more than it has shingles
    own = shared.groupBy("set_id", "n").agg(F.sort_array(F.collect_list(F.struct("frequency", "hash"))).alias("hashes"))
    rarest = own.withColumn("keep", F.size("hashes") - least_common(F.col("n")).cast("int") + 1).where("keep > 0") \
        .select("set_id", F.explode(F.slice("hashes", F.lit(1), F.col("keep"))).alias("kept")).select("set_id", "kept.*")
    links = _dealt_by_hash(rarest, F.col("frequency") > COMMON_ROWS).mapInArrow(_hubs, "set_id long, hub long")
    return connected_components(links).select(F.col("node").alias("set_id"), F.col("component").alias("region"))


def _fetch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = [shingles(text) for text in utf8_texts(batch["text"])]
        yield pa.RecordBatch.from_arrays(
            [batch["region"], batch["node"], pa.array([len(s) for s in sets], pa.int64()),
             pa.array([s.tobytes() for s in sets], pa.binary())], names=["region", "node", "n", "hashes"])


MEMBER_SCHEMA = "region long, node long, n long, hashes binary"


def region_links(nodes: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect the same documents as all links of a region do."""
    sizes = np.array([len(s) for s in sets])
    flat, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(flat, kind="stable")
    ranked = flat[order]
    starts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
    frequencies = np.diff(np.r_[starts, len(ranked)])
    terms = np.empty(len(flat), np.int64)
    terms[order] = np.repeat(np.arange(len(starts)), frequencies)
    postings, bounds = owners[order], np.r_[0, np.cumsum(sizes)]
    component, members = np.arange(len(sets)), [[i] for i in range(len(sets))]
    links = []
    for i in np.argsort(sizes, kind="stable"):
        if 2 * len(members[component[i]]) > len(sets):
            continue
        mine = terms[bounds[i]:bounds[i + 1]]
        mine = mine[frequencies[mine] > 1]
        if not len(mine):
            continue
        counts = frequencies[mine]
        found = postings[np.arange(counts.sum()) + np.repeat(starts[mine] - np.r_[0, np.cumsum(counts)[:-1]], counts)]
        if len(found) < len(sets):  # few postings are sorted, so that short texts cost no pass over the region
            others, common = np.unique(found, return_counts=True)
            near = others[100 * common >= LINK_PERCENT * (sizes[others] + sizes[i] - common)]
        else:
            common = np.bincount(found, minlength=len(sets))
            near = np.flatnonzero(100 * common >= LINK_PERCENT * (sizes + sizes[i] - common))
        for other in near[np.unique(component[near], return_index=True)[1]]:  # one of each component
            if component[other] != component[i]:
                links.append((int(nodes[i]), int(nodes[other])))
                small, large = sorted((component[i], component[other]), key=lambda c: len(members[c]))
                component[members[small]] = large
                members[large] += members[small]
                members[small] = []
    return links


def _join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each region; rows come sorted by region."""
    region, nodes, sets, links = None, [], [], []
    for batch in slices(batches):
        for key, node, hashes in zip(*(batch[c].to_pylist() for c in ("region", "node", "hashes")), strict=True):
            if key != region:
                links += region_links(np.array(nodes), sets) if len(nodes) > 1 else []
                region, nodes, sets = key, [], []
            nodes.append(node)
            sets.append(np.frombuffer(hashes, np.uint64))
        if links:
            yield _links(links)
            links = []
    links += region_links(np.array(nodes), sets) if len(nodes) > 1 else []
    if links:
        yield _links(links)


def _links(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*links)], names=["a", "b"])


def _cells(batches: Iterable[pa.RecordBatch], level: int) -> Iterator[pa.RecordBatch]:
    """Each document in the cell of its nearest pivot and in earlier cells where a linked one may be at home."""
    reach = 2 * (1 - LINK_PERCENT / 100) + 1e-9
    for batch in slices(batches):
        rows = []
        for region, node, n, hashes, pivots in zip(*(batch[c].to_pylist() for c in (
                "region", "node", "n", "hashes", "pivots")), strict=True):
            own = np.frombuffer(hashes, np.uint64)
            others = [np.frombuffer(pivot, np.uint64) for pivot in pivots]
            common = np.array([len(np.intersect1d(own, p, assume_unique=True)) for p in others])
            distance = 1 - common / (len(own) + np.array([len(p) for p in others]) - common)
            home = int(np.argmin(distance))
            for cell in range(home + 1):
                if cell == home or distance[cell] <= distance[home] + reach:
                    name = xxhash.xxh3_64_intdigest(f"{region}/{level}/{cell}".encode()) >> 1
                    rows.append((name, node, n, hashes))
        yield pa.RecordBatch.from_arrays(
            [pa.array(v, k) for v, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
            names=["region", "node", "n", "hashes"])


def _around_pivots(members: DataFrame, level: int) -> DataFrame:
    drawn = F.xxhash64("node", F.lit(level))
    pivots = members.groupBy("region", F.pmod(drawn, F.lit(PIVOTS)).alias("place")) \
        .agg(F.min_by("hashes", drawn).alias("pivot")).groupBy("region").agg(F.collect_list("pivot").alias("pivots"))
    return members.join(pivots, "region").mapInArrow(partial(_cells, level=level), MEMBER_SCHEMA)


def _block_pairs(members: DataFrame, weights: DataFrame, region_shingles: int) -> DataFrame:
    """Every two blocks of a region as a region of their own."""
    blocks = F.ceil(2 * F.col("weight") / F.lit(region_shingles)).cast("long") + 1
    mine = F.pmod(F.xxhash64("node", F.lit("block")), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return members.join(weights.withColumn("blocks", blocks), "region").withColumn("mine", mine).withColumn("other", other) \
        .select(F.xxhash64("region", F.least("mine", "other"), F.greatest("mine", "other")).alias("region"),
                "node", "n", "hashes")


def _fitting_regions(members: DataFrame, region_shingles: int) -> DataFrame:
    """The members in regions that one task can join; a document may be in several."""
    spark, fitting = members.sparkSession, []
    for level in range(PIVOT_LEVELS + 1):
        folder = fresh_folder(spark, "region-members")
        members.write.parquet(folder)
        members = spark.read.parquet(folder)
        large = members.groupBy("region").agg(F.sum("n").alias("weight")).where(F.col("weight") > region_shingles)
        if large.isEmpty():
            break
        fitting.append(members.join(large, "region", "left_anti"))
        members = members.join(large.select("region"), "region")
        members = _around_pivots(members, level) if level < PIVOT_LEVELS else _block_pairs(members, large, region_shingles)
    return _union([*fitting, members])


def _union(frames: list[DataFrame]) -> DataFrame:
    first, *others = frames
    for other in others:
        first = first.unionByName(other)
    return first


def near_duplicates(docs: DataFrame, region_shingles: int = REGION_SHINGLES) -> DataFrame:
    """doc_id, n_shingles and component_id (smallest doc_id reachable by links) for every row.

    Words are what ASCII white space separates, with A-Z in lower case. Documents
    without words, null texts included, are linked with nothing; so are rows with a
    null doc_id, whose component is null. Repeated rows stay. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    folder = fresh_folder(spark, "shingle-sets")
    docs.mapInArrow(_describe, DESCRIBED_SCHEMA).write.parquet(folder)
    described = spark.read.parquet(folder)
    named = described.where("n_shingles > 0 AND doc_id IS NOT NULL")
    nodes = named.groupBy("set_id").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    regions = candidate_regions(docs.where("doc_id IS NOT NULL"), described).join(nodes, "set_id").select("region", "node")
    if regions.count() <= BROADCAST_ROWS:
        regions = F.broadcast(regions)
    members = docs.join(regions, docs["doc_id"] == regions["node"]).select("region", "node", "text") \
        .mapInArrow(_fetch, MEMBER_SCHEMA).dropDuplicates(["region", "node"])
    fitting = _fitting_regions(members, region_shingles)
    links = fitting.repartition("region").sortWithinPartitions("region").mapInArrow(_join, "a long, b long")
    components = connected_components(links)
    known = nodes.join(components, "node", "left").where("copies > 1 OR component IS NOT NULL") \
        .select("set_id", F.coalesce("component", "node").alias("component"))
    return described.join(known, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
