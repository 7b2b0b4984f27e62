"""Remove passages that occur more than once in a corpus.

A passage is a run of at least WINDOW words that starts in two places, in two documents or in
one. Every window of that many words is hashed and counted over the whole corpus; a word goes
if any repeated window covers it, so passages go whole, whatever their length.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.shared_hashes import repeated_hashes, unpack
from carepulse.llm.words import WHITESPACE, Words, blocks, run_hashes, within

WINDOW = 35
# Bytes kept of a window's hash, besides the leading bits that give its range.
HASH_BYTES = 7
_KEPT_BITS = np.uint64((1 << 8 * HASH_BYTES) - 1)
_KEPT = pa.struct({"n_words": pa.int64(), "n_removed": pa.int64(), "text": pa.string()})


def _windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    places = within(words.bounds, window)
    return np.searchsorted(words.bounds, places, "right") - 1, run_hashes(words.hashes, window)[places]


def _covered(hashes: np.ndarray, repeated: np.ndarray, window: int) -> np.ndarray:
    """Which words of one text stand in a window whose hash is repeated."""
    change = np.zeros(len(hashes) + 1, np.int64)
    if len(repeated) and len(hashes) >= window:
        starts = np.flatnonzero(np.isin(run_hashes(hashes, window) & _KEPT_BITS, repeated))
        change[starts] += 1
        change[starts + window] -= 1
    return np.cumsum(change)[:-1] > 0


def _kept_texts(words: Words, gone: np.ndarray) -> list[str]:
    """The words of each text that are not gone, joined by single spaces."""
    starts, lengths = words.starts[~gone], words.lengths[~gone]
    change = np.zeros(len(words.data) + 2, np.int8)
    change[starts] += 1
    change[starts + lengths + 1] -= 1  # each word is followed by at least one separator
    data = np.where(WHITESPACE[words.data], np.uint8(0x20), words.data)
    left = data[np.cumsum(change, dtype=np.int8)[: len(data)] > 0].tobytes()
    sizes = np.append(0, np.cumsum(np.where(gone, 0, words.lengths + 1)))[words.bounds]
    return [left[a : max(a, b - 1)].decode() for a, b in zip(sizes[:-1], sizes[1:], strict=True)]


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word that lies in a repeated run of `window` words.

    Words are runs of anything but ASCII white space. Adds a struct `passages` to the documents:
    n_words, n_removed, and text, the words that stay, joined by single spaces. Null and empty
    texts have no words. A column named `passages` is replaced. Runs are judged on the texts as given, not on what is left.
    """
    found = repeated_hashes(documents.select("doc_id", "text"), partial(_windows, window=window), width=HASH_BYTES, counted=False)
    found = found.select("doc_id", F.col("hashes").alias("repeated"))

    @F.arrow_udf("struct<n_words:bigint,n_removed:bigint,text:string>")
    def remove(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        out = []
        for at, words in blocks(texts, WHITESPACE):
            hashes = words.hashes
            gone = []
            for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
                known = unpack(repeated[at + i].as_py() or b"", HASH_BYTES)
                gone.append(_covered(hashes[a:b], known, window))
            counts = zip(np.diff(words.bounds), gone, _kept_texts(words, np.concatenate(gone)), strict=True)
            out += [{"n_words": int(n), "n_removed": int(g.sum()), "text": t} for n, g, t in counts]
        return pa.array(out, _KEPT)

    rows = documents.select("doc_id", F.struct("*").alias("row")).join(found, "doc_id", "left")
    kept = [F.col("row")[c].alias(c) for c in documents.columns if c != "passages"]
    return rows.select(*kept, remove(F.col("row")["text"], "repeated").alias("passages"))


def passage_report(documents: DataFrame) -> DataFrame:
    """Per document: its words, the words removed, and a digest of the words that stay."""
    kept = remove_repeated_passages(documents.select("doc_id", "text"))
    digest = F.sha2(F.col("passages")["text"].cast("binary"), 256)
    return kept.select("doc_id", "passages.n_words", "passages.n_removed", digest.alias("kept_sha256"))
