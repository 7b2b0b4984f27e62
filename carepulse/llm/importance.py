"""Draw documents that look like a target set, by importance weights of hashed features.

Features are runs of one or two words, hashed to buckets by CRC-32. A bucket weighs as much
more as it is more frequent in the target texts than in the documents; a document's weight is
the mean over its features. Gumbel noise turns the ranking by weight into a random draw
without replacement, in which likelier documents come first.

A CRC is linear: apart from a constant for the length, it is the XOR of what each byte adds,
which depends on the byte and its distance from the end alone. So the CRCs of all features of
many texts are table lookups and one XOR reduction over their bytes.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.llm.words import PUNCTUATION, Words, blocks
from carepulse.operators.running import with_rank
from carepulse.sources.storage import written_step

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 25
SEED = 7

# Distances from the end of a feature that the table holds; longer features are folded.
BLOCK = 64
_BLOCKS_AT_ONCE = 1 << 17


def _advance(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The CRC registers after one more zero byte."""
    return (crc >> np.uint32(8)) ^ table[crc & np.uint32(0xFF)]


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """What a byte adds to a CRC, by its distance from the end and its value; and how a register
    changes over a block of zero bytes, by each of its four bytes."""
    initial = np.uint32(zlib.crc32(b"\0"))
    one = np.array([zlib.crc32(bytes([b])) for b in range(256)], np.uint32) ^ initial
    added = np.empty((BLOCK, 256), np.uint32)
    added[0] = one
    for distance in range(1, BLOCK):
        added[distance] = _advance(added[distance - 1], one)
    register = np.arange(256, dtype=np.uint32)
    over_block = np.stack([register << np.uint32(8 * k) for k in range(4)])
    for _ in range(BLOCK):
        over_block = _advance(over_block, one)
    return added, over_block


_ADDED, _OVER_BLOCK = _tables()


def _constants(lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of as many zero bytes as each length, computed once for each length."""
    kinds, place = np.unique(lengths, return_inverse=True)
    values = np.empty(len(kinds), np.uint32)
    crc = done = 0
    for i, length in enumerate(kinds.tolist()):
        crc = zlib.crc32(bytes(length - done), crc)
        values[i], done = crc, length
    return values[place]


def span_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of data[start:end] for spans that are in order, not empty and do not overlap."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    lengths = ends - starts
    n_blocks = (lengths + BLOCK - 1) // BLOCK
    # Blocks are counted from the end of a span, so only its first one can be short.
    first = np.cumsum(n_blocks) - n_blocks
    owner = np.repeat(np.arange(len(starts)), n_blocks)
    left = n_blocks[owner] - (np.arange(len(owner)) - first[owner])
    block_starts = np.maximum(ends[owner] - left * BLOCK, starts[owner])
    block_ends = ends[owner] - (left - 1) * BLOCK

    sizes = block_ends - block_starts
    parts = np.empty(len(sizes), np.uint32)
    for at in range(0, len(sizes), _BLOCKS_AT_ONCE):
        some = slice(at, at + _BLOCKS_AT_ONCE)
        size = sizes[some]
        offsets = np.cumsum(size) - size
        # Places of the bytes in `data`, and their distances from the end of the block.
        places = np.repeat(block_starts[some] - offsets, size)
        places += np.arange(len(places))
        distances = np.repeat(block_ends[some], size) - 1 - places
        parts[some] = np.bitwise_xor.reduceat(_ADDED.ravel()[distances * 256 + data[places]], offsets)

    crcs = parts[first]
    more = np.flatnonzero(n_blocks > 1)
    done = 1
    while len(more):
        crc = crcs[more]
        shifted = _OVER_BLOCK[0][crc & 0xFF] ^ _OVER_BLOCK[1][crc >> 8 & 0xFF] ^ _OVER_BLOCK[2][crc >> 16 & 0xFF] ^ _OVER_BLOCK[3][crc >> 24]
        crcs[more] = shifted ^ parts[first[more] + done]
        done += 1
        more = more[n_blocks[more] > done]
    return crcs ^ _constants(lengths)


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The text number and bucket of every feature of a block of texts."""
    lengths = words.lengths
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    # The words one after another, with one space behind each.
    data = np.full(int(ends[-1]) + 1 if len(ends) else 0, 0x20, np.uint8)
    word_bytes = np.ones(len(data), bool)
    word_bytes[ends] = False
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.starts] += 1
    inside[words.starts + lengths] -= 1
    data[word_bytes] = words.data[np.cumsum(inside, dtype=np.int8)[:-1] > 0]

    texts = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    pairs = np.flatnonzero(texts[1:] == texts[:-1])
    owners, crcs = [texts], [span_crcs(data, starts, ends)]
    # Neighbouring pairs share a word, so every other one is taken at a time.
    for some in (pairs[pairs % 2 == 0], pairs[pairs % 2 == 1]):
        owners.append(texts[some])
        crcs.append(span_crcs(data, starts[some], ends[some + 1]))
    return np.concatenate(owners), (np.concatenate(crcs) % np.uint32(BUCKETS)).astype(np.int64)


def feature_counts(texts: DataFrame) -> DataFrame:
    """How often the features of all texts fall in each bucket (bucket, n)."""

    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, words in blocks(batch.column(0), PUNCTUATION, lower=True):
                total += np.bincount(_features(words)[1], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    return texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(documents: DataFrame, target: DataFrame) -> np.ndarray:
    """1000 times the log of how much more frequent each bucket is in the target than in the
    documents, rounded down. Every bucket counts one more than it has, so none is empty."""
    counts = np.zeros((2, BUCKETS), np.int64)
    for row, texts in enumerate((documents, target)):
        for bucket, n in feature_counts(texts).collect():  # a row for each bucket at most
            counts[row, bucket] = n
    (s, t), (all_s, all_t) = counts.tolist(), counts.sum(axis=1).tolist()
    ratios = [(b + 1) * (all_s + BUCKETS) / ((a + 1) * (all_t + BUCKETS)) for a, b in zip(s, t, strict=True)]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def with_importance(documents: DataFrame, target: DataFrame) -> DataFrame:
    """Append how much each text looks like the target texts, as a struct `importance`.

    Words are runs of ASCII letters and digits and of any other characters than ASCII, A-Z in
    lower case. The struct holds n_words, n_features and weight, the mean gain of the text's
    features, rounded down (0 without features; null texts have none). A column named
    `importance` is replaced.
    """
    gains = bucket_gains(documents, target)
    kind = pa.struct({"n_words": pa.int64(), "n_features": pa.int64(), "weight": pa.int64()})

    @F.arrow_udf("struct<n_words:bigint,n_features:bigint,weight:bigint>")
    def weigh(texts: pa.Array) -> pa.Array:
        out = []
        for _, words in blocks(texts, PUNCTUATION, lower=True):
            n_texts = len(words.bounds) - 1
            owner, bucket = _features(words)
            n = np.bincount(owner, minlength=n_texts)
            total = np.zeros(n_texts, np.int64)
            np.add.at(total, owner, gains[bucket])
            columns = [np.diff(words.bounds).astype(np.int64), n.astype(np.int64), total // np.maximum(n, 1)]
            out.append(pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(kind)))
        return pa.concat_arrays(out) if out else pa.array([], kind)

    return documents.withColumn("importance", weigh("text"))


def draw(
    documents: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED, keep: list[str] | None = None
) -> DataFrame:
    """Draw `percent` in a hundred (rounded down) of the documents of at least `min_words` words,
    likelier ones first.

    Returns all documents with the columns in `keep` (all if not given) and a struct `draw`:
    n_features, weight, score (weight plus noise, which depends on seed and doc_id alone) and
    rank, from 1 for the highest score, ties to the smaller doc_id; null if not drawn. Rows that repeat a doc_id
    take part each on their own. A column named `draw` is replaced.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "draw" and (keep is None or c in keep)])
    weighed = with_importance(documents.select("doc_id", "text", kept.alias("row")), target)
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(hashed, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    rows = weighed.select("row", "doc_id", "importance.*").withColumn("score", F.col("weight") + noise)
    rows = written_step(rows)

    fit = F.col("n_words") >= min_words
    # Scores are whole numbers within some ten thousands, so this table stays small.
    per_score = rows.where(fit).groupBy("score").agg(F.count("*").alias("n"))
    above = F.sum("n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1))
    quota = rows.where(fit).count() * percent // 100
    lowest = per_score.withColumn("above", F.coalesce(above, F.lit(0))).where(F.col("above") < quota).agg(F.min("score")).first()[0]

    candidate = fit & (F.col("score") >= F.lit(lowest).cast("long"))
    ranked = with_rank(rows.where(candidate), [F.desc("score"), "doc_id"])
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= quota, F.col("rank")))
    others = rows.where(~F.coalesce(candidate, F.lit(False))).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others).select("row.*", F.struct("n_features", "weight", "score", "rank").alias("draw"))


def drawn_documents(documents: DataFrame, target: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The documents that :func:`draw` takes, with their own columns."""
    return draw(documents, target, percent).where(F.col("draw")["rank"].isNotNull()).drop("draw")


def importance_report(documents: DataFrame, target: DataFrame) -> DataFrame:
    """Per document: its features, weight, score and rank in the draw."""
    return draw(documents, target, keep=["doc_id"]).select("doc_id", "draw.*")
