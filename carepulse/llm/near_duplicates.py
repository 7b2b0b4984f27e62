"""Groups of near-duplicate documents: an exact join in the metric space of shingle sets.

The distance of two documents is 1 minus the Jaccard similarity of their sets of word
shingles, and documents within a radius of each other are linked. Unlike points in a plane,
most documents are at distance 1 from each other and from any pivot, so regions are
formed in two steps:

1. Single shingles are the first pivots. A document that shares too few of its shingles with
   any other is linked with none and is left out. Any other belongs to the region of its rarest
   shared shingle, and is replicated to the regions of the next ones, as many as a
   neighbour may lack without leaving the radius. Linked documents meet in a region.
2. In each region documents become pivots, first one, then more at a time. The triangle
   inequality leaves out documents whose distances to the region's first pivot differ by more
   than the radius, and so does the number of shingles that no other document has. What lies within the radius of a pivot is linked to it, so a region of
   copies, however large, is settled by its first pivot. Regions that still hold several
   groups go on with more pivots until every document outside the largest part was one.

"""

from __future__ import annotations

import uuid
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from carepulse.llm.shared_hashes import repeated_hashes, unpack
from carepulse.llm.words import WHITESPACE, Words, blocks, run_hashes, within
from carepulse.sources.storage import warehouse

# Shingles are compared by so many bytes of their hashes: two sets of a thousand shingles
# then appear to share one that they don't in about one of 300 million pairs.
HASH_BYTES = 6


def _written(step: DataFrame) -> DataFrame:
    """A step's rows as a table in the shared folder. Unlike a checkpoint, the table carries no
    constraints of the plan behind it, which would pile up in the driver over many rounds."""
    path = f"{warehouse(step.sparkSession)}/near-duplicates/{uuid.uuid4().hex}"
    step.write.parquet(path)
    return step.sparkSession.read.schema(step.schema).parquet(path)


def _sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text of a block: text numbers and hashes, both in order. A text of
    fewer than n words has all of them as its one shingle."""
    places = within(words.bounds, n)
    texts = np.searchsorted(words.bounds, places, "right") - 1
    hashes = run_hashes(words.hashes, n)[places]
    sizes = np.diff(words.bounds)
    short = np.flatnonzero((sizes > 0) & (sizes < n))
    whole = [run_hashes(words.hashes[words.bounds[t] : words.bounds[t + 1]], int(sizes[t])) for t in short]
    texts, hashes = np.append(texts, short), np.concatenate([hashes, *whole])
    order = np.lexsort((hashes, texts))
    texts, hashes = texts[order], hashes[order]
    new = np.append(True, (np.diff(texts) != 0) | (hashes[1:] != hashes[:-1]))[: len(texts)]
    return texts[new], hashes[new]


def _sizes_and_prints(documents: DataFrame, n: int) -> DataFrame:
    """Per document the size of its set and a 128-bit fingerprint of it."""

    @F.arrow_udf("struct<size:bigint,high:bigint,low:bigint>")
    def summary(column: pa.Array) -> pa.Array:
        parts = []
        for _, words in blocks(column, WHITESPACE, lower=True):
            texts, hashes = _sets(words, n)
            count = len(words.bounds) - 1
            ends = np.searchsorted(texts, np.arange(count + 1))
            sums = [np.append(np.uint64(0), np.cumsum(h)) for h in (hashes, (hashes ^ (hashes >> np.uint64(29))) * _ODD)]
            parts.append([np.diff(ends), *[(s[ends[1:]] - s[ends[:-1]]).view(np.int64) for s in sums]])
        arrays = [np.concatenate(x) for x in zip(*parts, strict=True)] or [np.zeros(0, np.int64)] * 3
        return pa.StructArray.from_arrays([pa.array(a, pa.int64()) for a in arrays], ["size", "high", "low"])

    return documents.select("doc_id", "key", summary("text").alias("set")).select("doc_id", "key", "set.*")


_ODD = np.uint64(0xD6E8FEB86659FD93)


def _regions(candidates: DataFrame, percent: int) -> DataFrame:
    """The regions (by shingle) that each candidate belongs to. `place` counts the document's rarer
    shared shingles, whose regions it is in as well."""

    @F.arrow_udf("array<bigint>")
    def rarest(size: pa.Array, hashes: pa.Array, copies: pa.Array) -> pa.Array:
        out = []
        for n, h, c in zip(size.to_pylist(), hashes.to_pylist(), copies.to_pylist(), strict=True):
            keys, rare = unpack(h, HASH_BYTES), np.frombuffer(c, np.uint8)
            windows = len(keys) - -(-percent * n // 100) + 1
            out.append(keys[np.lexsort((keys, rare))[:windows]].view(np.int64))
        return pa.array(out, pa.list_(pa.int64()))

    return candidates.select("doc_id", "size", "n_shared", F.posexplode(rarest("size", "hashes", "copies")).alias("place", "region"))


@F.arrow_udf(LongType())
def _common(a: pa.Array, b: pa.Array) -> pa.Array:
    """Number of shingles that two packed sets share."""
    pairs = zip(a.to_pylist(), b.to_pylist(), strict=True)
    return pa.array([len(np.intersect1d(unpack(x, HASH_BYTES), unpack(y, HASH_BYTES), True)) for x, y in pairs], pa.int64())


def _measured(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add the size of the intersection and of the union to pairs (a, b) and their other columns."""
    sets = candidates.select("doc_id", "size", "hashes")
    one = sets.select(F.col("doc_id").alias("a"), F.col("size").alias("size_a"), F.col("hashes").alias("set_a"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("size").alias("size_b"), F.col("hashes").alias("set_b"))
    both = pairs.join(two, "b").join(one, "a").withColumn("common", _common("set_a", "set_b"))
    return both.select(*pairs.columns, "common", (F.col("size_a") + F.col("size_b") - F.col("common")).alias("union"))


def connected(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each id by links (a, b), as (doc_id, component)."""
    edges = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    edges = _written(edges)
    labels = _written(edges.groupBy(F.col("a").alias("doc_id")).agg(F.least(F.min("b"), F.col("doc_id")).alias("component")))
    while True:
        # Take the smallest label of the neighbours, then the label of that label.
        near = edges.join(labels, edges["b"] == labels["doc_id"]).groupBy("a").agg(F.min("component").alias("near"))
        moved = labels.join(near, labels["doc_id"] == near["a"]).select("doc_id", "component", F.least("component", "near").alias("next"))
        jump = labels.select(F.col("doc_id").alias("next"), F.col("component").alias("further"))
        moved = _written(moved.join(jump, "next").select("doc_id", "component", F.least("next", "further").alias("now")))
        changed = moved.where("now < component").limit(1).count()
        labels = moved.select("doc_id", F.col("now").alias("component"))
        if not changed:
            return labels


def _components(candidates: DataFrame, regions: DataFrame, percent: int) -> DataFrame:
    """Groups of candidates connected by links, as (doc_id, component)."""
    radius, pivots = 1 - percent / 100, 1
    labels = candidates.select("doc_id", F.col("doc_id").alias("component"))
    # `far` is the distance of a document to its region's first pivot, null if it isn't known.
    regions = regions.withColumn("far", F.lit(None).cast("double"))
    # Edits leave shingles that no other document has, so the document with the smallest part of
    # them is nearest to the middle of its group, and links more of it than any other pivot.
    order = Window.partitionBy("region").orderBy((F.col("n_shared") / F.col("size")).desc(), F.xxhash64("doc_id"), "doc_id")
    while True:
        # Regions whose documents are all connected are settled.
        regions = regions.join(labels, "doc_id")
        parts = regions.groupBy("region").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        regions = _written(regions.join(parts.where("low < high").select("region"), "region"))
        if regions.isEmpty():
            return labels
        chosen = regions.withColumn("n", F.row_number().over(order)).where(F.col("n") <= pivots).select(
            "region",
            F.col("doc_id").alias("pivot"),
            F.col("component").alias("own"),
            F.col("far").alias("pivot_far"),
            F.col("size").alias("pivot_size"),
            (F.col("n_shared") - F.col("place")).alias("pivot_left"),
        )
        near = F.coalesce(F.abs(F.col("far") - F.col("pivot_far")) <= radius + 1e-9, F.lit(True))
        # Two documents need to meet only in the region of the rarest shingle they have in common.
        # There, they can have no more in common than either's shared shingles from that one on.
        common = F.least(F.col("n_shared") - F.col("place"), "pivot_left")
        near &= 100 * common >= percent * (F.col("size") + F.col("pivot_size") - common)
        meet = regions.join(chosen, "region").where("component <> own").where(near)
        ends = F.array_sort(F.array(F.struct("doc_id", "component"), F.struct(F.col("pivot").alias("doc_id"), F.col("own").alias("component"))))
        pairs = meet.select(ends[0].alias("one"), ends[1].alias("two")).select(
            F.col("one.doc_id").alias("a"), F.col("two.doc_id").alias("b"), F.col("one.component").alias("low"), F.col("two.component").alias("high")
        ).distinct()
        measured = _written(_measured(pairs, candidates))
        # Links join whole groups, so only groups are connected anew.
        links = measured.where(100 * F.col("common") >= percent * F.col("union")).select(F.col("low").alias("a"), F.col("high").alias("b"))
        if pivots == 1:
            near = meet.select("region", "doc_id", "pivot", F.least("doc_id", "pivot").alias("a"), F.greatest("doc_id", "pivot").alias("b"))
            near = near.join(measured.drop("low", "high"), ["a", "b"]).select("region", "doc_id", (1 - F.col("common") / F.col("union")).alias("far"))
            regions = regions.drop("far").join(near, ["region", "doc_id"], "left")
        # Pivots were compared with their whole region, so only the others go on.
        done = chosen.select("region", F.col("pivot").alias("doc_id"))
        regions = _written(regions.drop("component").join(done, ["region", "doc_id"], "left_anti"))
        if not links.isEmpty():
            known = connected(links).select(F.col("doc_id").alias("component"), F.col("component").alias("joined"))
            labels = labels.join(known, "component", "left").select("doc_id", F.coalesce("joined", "component").alias("component"))
            labels = _written(labels)
        pivots *= 16


def _keyed(documents: DataFrame) -> DataFrame:
    """Add `key`, which tells documents apart even where different texts have the same doc_id. Only
    rows that repeat both have the same key."""
    return documents.withColumn("key", F.xxhash64("doc_id", "text"))


def _grouped(documents: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Per row of (doc_id, text, key): doc_id, key, size of its set, its group (the key of one of its
    documents) and component_id."""
    summaries = _written(_sizes_and_prints(documents, shingle_words))
    # Documents with equal sets are represented by one of them.
    prints = summaries.where("size > 0").groupBy("size", "high", "low").agg(F.min("key").alias("one"), F.min("doc_id").alias("first"))

    keys = documents.select(F.col("key").alias("doc_id"), "text")
    shared = repeated_hashes(keys, partial(_sets, n=shingle_words), True, HASH_BYTES, percent, once=True)
    candidates = _written(shared.join(prints.select(F.col("one").alias("doc_id")), "doc_id", "left_semi"))
    found = _components(candidates, _regions(candidates, percent), percent).select(F.col("doc_id").alias("one"), "component")
    # Written, so that the join below reads plain rows and a large group can be split over tasks.
    lowest = _written(found.join(prints.select("one", "first"), "one").groupBy("component").agg(F.min("first").alias("lowest")))
    found = found.join(lowest, "component")
    grouped = summaries.join(prints, ["size", "high", "low"], "left").join(found, "one", "left")
    return grouped.select(
        "doc_id",
        "key",
        "size",
        F.coalesce("component", "one", "key").alias("group"),
        F.coalesce("lowest", "first", "doc_id").alias("component_id"),
    )


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (doc_id, text) by links between those whose shingle sets have a Jaccard
    similarity of at least `percent` in a hundred.

    Words are separated by ASCII white space, with A-Z lower-cased. Returns doc_id, n_shingles and
    component_id, the smallest doc_id reachable by links, for each row. A text of fewer words than
    a shingle is one shingle; one without words, or null, has none and is a group of its own.
    Different texts with the same doc_id are compared as different documents.
    """
    groups = _grouped(_keyed(documents.select("doc_id", "text")), shingle_words, percent)
    return groups.select("doc_id", F.col("size").alias("n_shingles"), "component_id")


def without_near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group, the one with the smallest doc_id, with all its columns. Of rows that
    repeat it, one stays."""
    rows = _keyed(documents.select(F.struct("*").alias("row"), "doc_id", "text"))
    groups = _written(_grouped(rows.select("doc_id", "text", "key"), shingle_words, percent).where("size > 0"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    first = groups.groupBy("group").agg(F.min(order)["key"].alias("key"))
    kept = rows.join(groups.join(first, "key", "left_anti").select("key"), "key", "left_anti")
    repeated = _written(groups.groupBy("key").count().where("count > 1").select("key"))
    if not repeated.isEmpty():
        single = kept.join(repeated, "key", "left_anti")
        kept = single.unionByName(kept.join(repeated, "key", "left_semi").dropDuplicates(["key"]))
    return kept.select("row.*")
