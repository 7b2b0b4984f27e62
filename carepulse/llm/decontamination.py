"""Find and remove training documents that hold passages of a benchmark.

Each task turns its documents, a few megabytes at a time, into a suffix array over
words and binary-searches every window of every benchmark item in it. Documents never
move: the benchmark is small and goes to them, the result comes back as a column.

A window is 13 consecutive words of an item; an item of fewer words is one window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.llm.words import PUNCTUATION, Words, blocks, within

WINDOW = 13
# Benchmark text sent to the executors at once; a larger benchmark goes in several groups.
GROUP_BYTES = 16_000_000

_MATCH = "struct<item_id:bigint,item_word:bigint,doc_word:bigint,n_words:bigint>"
_FOUND = f"struct<n_words:bigint,spans:array<struct<start:bigint,stop:bigint>>,matches:array<{_MATCH}>>"


class BenchmarkWindows:
    """The windows of benchmark items, ready to be searched for in suffix arrays.

    Words are numbered by their place in the sorted vocabulary of the benchmark, from 1;
    0 is any other word. Several numbers are packed in one integer, so that a
    comparison covers several words.
    """

    def __init__(self, ids: list[int | None], texts: list[str | None], window: int = WINDOW):
        words = Words(pa.array(texts, pa.string()), PUNCTUATION, lower=True)
        self.vocabulary = np.unique(words.hashes)
        self.bits = max(1, len(self.vocabulary).bit_length())
        self.packed = max(1, min(window, 62 // self.bits))
        numbers = np.append(self.number(words.hashes), np.zeros(window, np.int64))
        sizes = np.diff(words.bounds)
        starts, lengths = within(words.bounds, window), window
        short = np.flatnonzero((sizes > 0) & (sizes < window))
        lengths = np.append(np.full(len(starts), window), sizes[short])
        starts = np.append(starts, words.bounds[:-1][short])
        item = np.searchsorted(words.bounds, starts, "right") - 1
        self.item, self.offset, self.lengths = item, starts - words.bounds[item], lengths
        self.ids = ids
        # Per level of packed words: the smallest packed value that fits, and the first beyond.
        self.levels = []
        for done in range(0, window, self.packed):
            low, room = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
            for k in range(done, done + self.packed):
                used = k < lengths
                low = low << self.bits | np.where(used, numbers[np.minimum(starts + k, len(numbers) - 1)], 0)
                room += np.where(used, 0, self.bits)
            self.levels.append((low, low + (np.int64(1) << room)))

    def number(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """All places where a window occurs: window numbers and word positions."""
        numbers = self.number(words.hashes)
        room = self.packed * (len(self.levels) + 1)
        padded = np.append(numbers, np.zeros(room + self.packed, np.int64))
        keys = np.zeros(len(numbers) + room, np.int64)
        for k in range(self.packed):
            keys = keys << self.bits | padded[k : k + len(keys)]
        suffixes = suffix_array(keys, np.flatnonzero(numbers), self.packed, self.packed * len(self.levels))
        first, last = np.zeros(len(self.item), np.int64), np.full(len(self.item), len(suffixes))
        for level, (low, beyond) in enumerate(self.levels):
            ahead = keys[level * self.packed :]
            first, last = _bisect(ahead, suffixes, first, last, low), _bisect(ahead, suffixes, first, last, beyond)
        counts = last - first
        window = np.repeat(np.arange(len(counts)), counts)
        place = suffixes[np.arange(len(window)) + np.repeat(first - (np.cumsum(counts) - counts), counts)]
        text = np.searchsorted(words.bounds, place, "right")
        inside = place + self.lengths[window] <= words.bounds[text]
        return window[inside], place[inside]


def suffix_array(keys: np.ndarray, suffixes: np.ndarray, packed: int, depth: int) -> np.ndarray:
    """Sort suffixes by their first `depth` words. `keys` holds the packed words from each
    position on; ties are broken by doubling the number of words compared."""
    order = suffixes[np.argsort(keys[suffixes], kind="stable")]
    ordered = keys[order]
    width = packed
    while width < depth and len(order):
        new = np.append(True, ordered[1:] != ordered[:-1])
        group = np.cumsum(new)
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(tied):
            break
        rank = np.zeros(len(keys) + width, np.int64)
        rank[order] = group
        ordered = group << np.int64(32)
        ordered[tied] |= rank[order[tied] + width]
        again = np.argsort(ordered[tied], kind="stable")
        order[tied], ordered[tied] = order[tied][again], ordered[tied][again]
        width *= 2
    return order


def _bisect(keys: np.ndarray, suffixes: np.ndarray, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
    """For each value, the first of suffixes[low:high] whose key is not below it."""
    low, high = low.copy(), high.copy()
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        below = keys[suffixes[middle]] < value[open_]
        low[open_[below]] = middle[below] + 1
        high[open_[~below]] = middle[~below]
        open_ = open_[low[open_] < high[open_]]
    return low


def _matches(index: BenchmarkWindows, words: Words) -> list[dict]:
    """Per text of a block: its word count, spans of words inside found windows, and the
    longest verbatim match with each item."""
    window, place = index.search(words)
    out = [{"n_words": int(n), "spans": [], "matches": []} for n in np.diff(words.bounds)]
    if not len(window):
        return out
    count = len(words.hashes) + 1
    ends = np.bincount(place + index.lengths[window], minlength=count)
    covered = np.cumsum(np.bincount(place, minlength=count) - ends) > 0
    change = np.append(True, covered[1:] != covered[:-1])
    change[words.bounds[:-1][words.bounds[:-1] < count]] = True
    edges = np.flatnonzero(change)
    for start, stop in zip(edges, np.append(edges[1:], count), strict=True):
        if covered[start]:
            text = int(np.searchsorted(words.bounds, start, "right")) - 1
            out[text]["spans"].append({"start": int(start - words.bounds[text]), "stop": int(stop - words.bounds[text])})
    # Windows of one item that follow each other in the text too form one longer match.
    text = np.searchsorted(words.bounds, place, "right") - 1
    item, offset = index.item[window], index.offset[window]
    by = np.lexsort((place, place - offset, item, text))
    text, item, offset, place, length = text[by], item[by], offset[by], place[by], index.lengths[window][by]
    joined = (np.diff(text) == 0) & (np.diff(item) == 0) & (np.diff(place - offset) == 0) & (np.diff(place) == 1)
    heads = np.flatnonzero(np.append(True, ~joined))
    total = np.diff(np.append(heads, len(text))) - 1 + length[heads]
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for h, n in zip(heads, total, strict=True):
        key, found = (int(text[h]), int(item[h])), (int(n), -int(place[h]), -int(offset[h]))
        best[key] = max(best.get(key, found), found)
    for (t, i), (n, at, begin) in best.items():
        start = -at - int(words.bounds[t])
        out[t]["matches"].append({"item_id": index.ids[i], "item_word": -begin, "doc_word": start, "n_words": n})
    return out


def _groups(benchmark: DataFrame, group_bytes: int) -> list[BenchmarkWindows]:
    """The benchmark's items in groups of bounded size."""
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), F.col("text").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-size // group_bytes) or 1
    out = []
    for k in range(n):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(n)) == k).collect()
        out.append(BenchmarkWindows([r.id for r in rows], [r.text for r in rows]))
    return out


def _finder(index) -> callable:
    @F.arrow_udf(_FOUND)
    def find(texts: pa.Array) -> pa.Array:
        found = []
        for _, words in blocks(texts, PUNCTUATION, lower=True):
            found += _matches(index.value, words)
        return pa.array(found, _ARROW_FOUND)

    return find


_ARROW_FOUND = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
        "matches": pa.list_(pa.struct({k: pa.int64() for k in ("item_id", "item_word", "doc_word", "n_words")})),
    }
)


def _covered(spans: Column) -> Column:
    """Number of words inside at least one span."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("stop"))
    return F.aggregate(
        F.array_sort(spans),
        start,
        lambda a, s: F.struct(
            (a["n"] + F.greatest(F.lit(0), s["stop"] - F.greatest(s["start"], a["stop"]))).alias("n"),
            F.greatest(a["stop"], s["stop"]).alias("stop"),
        ),
        lambda a: a["n"],
    )


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Add to each document what it shares with the benchmark, as a struct `benchmark`:
    n_words, n_hit (words inside any occurrence of a window), matches (the longest verbatim
    match with each item and where it starts in both), and contaminated (at least one word
    in twenty is hit).

    Null and wordless texts have no words and are clean. Items without words match
    nothing; an item without an id still counts as a match. All other columns stay.
    """
    groups = _groups(benchmark, group_bytes)
    found = [_finder(documents.sparkSession.sparkContext.broadcast(g))(F.col("text")) for g in groups]
    out = documents.withColumn("benchmark", F.array(*found))
    n_words = F.col("benchmark")[0]["n_words"]
    n_hit = _covered(F.flatten(F.col("benchmark")["spans"]))
    out = out.withColumn(
        "benchmark",
        F.struct(
            n_words.alias("n_words"), n_hit.alias("n_hit"), F.flatten(F.col("benchmark")["matches"]).alias("matches")
        ),
    )
    hit, words = F.col("benchmark")["n_hit"], F.col("benchmark")["n_words"]
    return out.withColumn("benchmark", F.col("benchmark").withField("contaminated", (hit > 0) & (20 * hit >= words)))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    marked = benchmark_matches(documents.select(F.struct("*").alias("row"), "text"), benchmark)
    return marked.where(~F.col("benchmark")["contaminated"]).select("row.*")


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: word count, hit words, the items found in it (their number and a digest
    of their ids) and whether it is contaminated."""
    marked = benchmark_matches(documents.select("doc_id", "text"), benchmark)
    ids = F.array_distinct(F.filter(F.col("benchmark")["matches"]["item_id"], lambda i: i.isNotNull()))
    items = F.array_sort(F.transform(ids, lambda i: i.cast("string")))
    return marked.select(
        "doc_id",
        F.col("benchmark")["n_words"].alias("n_words"),
        F.col("benchmark")["n_hit"].alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        F.col("benchmark")["contaminated"].alias("contaminated"),
        F.array_max(F.col("benchmark")["matches"]["n_words"]).alias("longest_match"),
    )
