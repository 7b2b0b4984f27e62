"""Find what texts have in common, by hashes of word runs counted over all texts.

Hashes travel as packed arrays: a block of texts gives one row for each hash range, and a
range is counted in one task. What it finds goes back the same way, one row for each group of
documents. The number of ranges and groups follows the amount of text. All entries of one hash
meet in its range; where hashes need no exact count, that is two for each block of texts, however common it is.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.words import WHITESPACE, Words, blocks, mix

# Text bytes whose hashes go to one range.
RANGE_BYTES = 24 << 20
_PACKED = "range int, known boolean, docs binary, sizes binary, counts binary, hashes binary"
_FOUND = "bucket int, docs binary, sizes binary, counts binary, hashes binary, copies binary"
_SHARED = "doc_id bigint, size bigint, n_shared bigint, hashes binary, copies binary"

Hasher = Callable[[Words], tuple[np.ndarray, np.ndarray]]


def pack(hashes: np.ndarray, width: int) -> np.ndarray:
    """The lower `width` bytes of each hash, as one value of bytes each."""
    return np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8)[:, :width]).view(f"V{width}").ravel()


def unpack(data: bytes, width: int) -> np.ndarray:
    """The hashes in packed bytes, with zeros in place of the upper bytes."""
    hashes = np.zeros((len(data) // width, 8), np.uint8)
    hashes[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return hashes.view("<u8").ravel()


def _binaries(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Cut an array into binary values that end at the given items."""
    offsets = np.append(0, ends).astype(np.int64) * data.itemsize
    data = np.ascontiguousarray(data)
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.binary())


def _known(hashes: np.ndarray) -> np.ndarray:
    """Which hashes have two equal ones before them."""
    order = np.argsort(hashes, kind="stable")
    known = np.zeros(len(hashes), bool)
    known[order[2:]] = hashes[order[2:]] == hashes[order[:-2]]
    return known


def _packed(documents: DataFrame, hasher: Hasher, lower: bool, ranges: int, width: int, counted: bool) -> DataFrame:
    """The texts' hashes, one row for each range and block of texts.

    Unless they are `counted`, a block sends a hash twice at most to its range. Further ones are known to
    repeat and only return to their documents, so they are spread over all ranges."""

    def send(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for at, words in blocks(batch.column("text"), WHITESPACE, lower):
                texts, hashes = hasher(words)
                sizes = np.bincount(texts, minlength=1)
                part = ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int32)
                if not counted:
                    known = np.flatnonzero(_known(hashes))
                    part[known] = ranges + mix(ids[at + texts[known]].astype(np.uint64)) % np.uint64(ranges)
                order = np.argsort(part, kind="stable")
                part, texts, hashes = part[order], texts[order], hashes[order]
                heads = np.flatnonzero(np.append(True, (np.diff(texts) != 0) | (np.diff(part) != 0))[: len(texts)])
                counts = np.diff(np.append(heads, len(texts))).astype(np.int32)
                kinds, ends = np.unique(part, return_index=True)
                ends = np.append(ends[1:], len(part))
                doc_ends = np.searchsorted(heads, ends)
                docs = texts[heads]
                columns = [
                    pa.array(kinds % ranges, pa.int32()),
                    pa.array(kinds >= ranges),
                    _binaries(ids[at + docs].astype(np.int64), doc_ends),
                    _binaries(sizes[docs].astype(np.int64), doc_ends),
                    _binaries(counts, doc_ends),
                    _binaries(pack(hashes, width), ends),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["range", "known", "docs", "sizes", "counts", "hashes"])

    return documents.where("doc_id is not null").select("doc_id", "text").mapInArrow(send, _PACKED)


def _read(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _repeated(rows: pa.Table, buckets: int, width: int, once: bool) -> pa.Table:
    """Within a range, the hashes of each text that occur more than once, and how often (up to 255),
    one row for each bucket of documents."""
    docs, sizes, counts = _read(rows["docs"], "<i8"), _read(rows["sizes"], "<i8"), _read(rows["counts"], "<i4")
    hashes = unpack(b"".join(rows["hashes"].to_pylist()), width)
    if once:
        # A text's hashes in a range come together, so a further entry is another row of the document.
        new = np.zeros(len(docs), bool)
        new[np.unique(docs, return_index=True)[1]] = True
        hashes = hashes[np.repeat(new, counts)]
        docs, sizes, counts = docs[new], sizes[new], counts[new]
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    heads = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    repeats = np.diff(np.append(heads, len(ordered)))
    copies = np.empty(len(hashes), np.uint8)
    copies[order] = np.repeat(np.minimum(repeats, 255), repeats)
    if not once:
        in_row = [len(part.as_py()) // width for part in rows["hashes"]]
        copies[np.repeat(rows["known"].to_numpy(), in_row) & (copies < 2)] = 2
    owner = np.repeat(np.arange(len(docs)), counts)[copies > 1]
    hashes, copies = hashes[copies > 1], copies[copies > 1]
    bucket = (mix(docs.astype(np.uint64)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket[owner], kind="stable")
    owner, hashes, copies = owner[order], hashes[order], copies[order]
    heads = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])[: len(owner)])
    some, found = owner[heads], np.diff(np.append(heads, len(owner))).astype(np.int32)
    kinds, begins = np.unique(bucket[owner], return_index=True)
    ends = np.append(begins[1:], len(owner))
    doc_ends = np.searchsorted(heads, ends)
    columns = [pa.array(kinds, pa.int32()), _binaries(docs[some], doc_ends), _binaries(sizes[some], doc_ends)]
    columns += [_binaries(found, doc_ends), _binaries(pack(hashes, width), ends), _binaries(copies, ends)]
    return pa.Table.from_arrays(columns, ["bucket", "docs", "sizes", "counts", "hashes", "copies"])


def _by_document(rows: pa.Table, width: int, percent: int) -> pa.Table:
    """Put together what all ranges found for the documents of a bucket."""
    docs, sizes, counts = _read(rows["docs"], "<i8"), _read(rows["sizes"], "<i8"), _read(rows["counts"], "<i4")
    hashes, copies = _read(rows["hashes"], f"V{width}"), _read(rows["copies"], np.uint8)
    ids, first, place = np.unique(docs, return_index=True, return_inverse=True)
    owner = np.repeat(place, counts)
    n_shared = np.bincount(owner, minlength=len(ids))
    enough = 100 * n_shared >= percent * sizes[first]
    order = np.argsort(owner, kind="stable")
    order = order[enough[owner[order]]]
    ends = np.cumsum(n_shared[enough])
    columns = [ids[enough], sizes[first][enough], n_shared[enough], _binaries(hashes[order], ends), _binaries(copies[order], ends)]
    return pa.Table.from_arrays([pa.array(c) for c in columns], ["doc_id", "size", "n_shared", "hashes", "copies"])


def repeated_hashes(
    documents: DataFrame, hasher: Hasher, lower: bool = False, width: int = 8, percent: int = 0, once: bool = False, counted: bool = True
) -> DataFrame:
    """The hashes of each document (doc_id, text) that occur more than once in all documents.

    `hasher` gives the text numbers, in order, and the hashes of a block of texts; the lower
    `width` bytes of a hash are kept. Returns doc_id, size (all its hashes), n_shared, hashes
    (packed) and copies (how often each occurs, up to 255) for documents that share any, and at
    least `percent` in a hundred. With `once`, equal rows that repeat a doc_id count as one.
    Unless they are `counted`, copies only tell that a hash repeats, and a hash that a third of all documents
    have is spread over many tasks.
    """
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = int(total // RANGE_BYTES) + 1
    packed = _packed(documents, hasher, lower, ranges, width, counted)
    found = packed.groupBy("range").applyInArrow(lambda rows: _repeated(rows, ranges, width, once), _FOUND)
    return found.groupBy("bucket").applyInArrow(lambda rows: _by_document(rows, width, percent), _SHARED)
