"""Exact top-k search of integer vectors by inner product.

Candidates stay where they are. Each task turns its vectors, a block at a time, into
postings (for each component, the vectors that have it and their weights). Every query adds
weight x posting for each of its components to a dense array of scores; the best of each
block are selected by partition, kept per task, and merged in one small shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Queries sent to all tasks at once; more queries take further passes over the candidates.
QUERY_BLOCK = 8192
_SCORED_AT_ONCE = 256
_CANDIDATE_BLOCK = 4096


def integer_vector(vector: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of each component, or null if the vector or a component is null or
    not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


class _Sparse:
    """Rows of vectors as (row, component, weight) without zero weights."""

    def __init__(self, ids: np.ndarray, vectors: pa.Array):
        self.ids = ids
        lengths = np.diff(vectors.offsets.to_numpy())
        weight = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        row = np.repeat(np.arange(len(lengths)), lengths)
        component = np.arange(len(weight)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        used = np.flatnonzero(weight)
        used = used[np.argsort(component[used], kind="stable")]
        self.row, self.weight = row[used], weight[used]
        components, begins = np.unique(component[used], return_index=True)
        ends = np.append(begins[1:], len(used))
        self.postings = {int(c): slice(a, b) for c, a, b in zip(components, begins, ends, strict=True)}


def _scores(queries: _Sparse, block: _Sparse) -> np.ndarray:
    scores = np.zeros((len(queries.ids), len(block.ids)), np.int64)
    for component, asked in queries.postings.items():
        if (found := block.postings.get(component)) is None:
            continue
        rows, columns = queries.row[asked], block.row[found]
        added = np.multiply.outer(queries.weight[asked], block.weight[found])
        if added.shape == scores.shape:  # both sides have the component in every vector
            scores += added
        else:
            scores[np.ix_(rows, columns)] += added
    return scores


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids."""
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def _search(parts, k: int):
    def run(batches):
        queries = [_Sparse(np.array(ids), pa.array(vectors, pa.list_(pa.int64()))) for ids, vectors in parts.value]
        kept = [[(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in part.ids] for part in queries]
        for batch in batches:
            for at in range(0, len(batch), _CANDIDATE_BLOCK):
                rows = batch.slice(at, _CANDIDATE_BLOCK)
                block = _Sparse(rows.column("id").to_numpy(zero_copy_only=False), pa.concat_arrays([rows.column("vector")]))
                for part, best in zip(queries, kept, strict=True):
                    scores = _scores(part, block)
                    for i, own in enumerate(part.ids):
                        found = np.flatnonzero(block.ids != own) if own in block.ids else slice(None)
                        ids, row = block.ids[found], scores[i][found]
                        top = _best(ids, row, k)
                        ids, row = np.append(best[i][0], ids[top]), np.append(best[i][1], row[top])
                        top = _best(ids, row, k)
                        best[i] = ids[top], row[top]
        for part, best in zip(queries, kept, strict=True):
            sizes = [len(ids) for ids, _ in best]
            if sum(sizes):
                yield pa.RecordBatch.from_pydict(
                    {
                        "query_id": np.repeat(part.ids, sizes),
                        "vec_id": np.concatenate([ids for ids, _ in best]),
                        "score": np.concatenate([row for _, row in best]),
                    }
                )

    return run


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The k vectors with the highest inner product for each query, ties to the smaller id.

    Both inputs have (id, vector), vectors as arrays of integers; rows with a null id or vector
    take no part. A query is never its own result. Vectors may differ in length: a missing
    component counts as 0. Returns query_id, rank (from 1), vec_id, score; a query with fewer
    than k candidates gets them all.
    """
    spark = vectors.sparkSession
    vectors, queries = (x.select("id", "vector").where("id is not null and vector is not null") for x in (vectors, queries))
    n = max(1, -(-queries.count() // query_block))
    found = []
    for part in range(n):
        rows = queries.where(F.pmod(F.xxhash64("id"), F.lit(n)) == part).orderBy("id").collect()
        parts = [rows[i : i + _SCORED_AT_ONCE] for i in range(0, len(rows), _SCORED_AT_ONCE)]
        shared = spark.sparkContext.broadcast([([r.id for r in p], [list(r.vector) for r in p]) for p in parts])
        found.append(vectors.mapInArrow(_search(shared, k), "query_id bigint, vec_id bigint, score bigint"))
    best = found[0]
    for more in found[1:]:
        best = best.unionAll(more)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(embeddings: DataFrame, k: int = 10, every: int = 100) -> DataFrame:
    """For each embedding whose vec_id is a multiple of `every`, its k nearest among all."""
    vectors = embeddings.select(F.col("vec_id").alias("id"), integer_vector(F.col("embedding")).alias("vector"))
    return exact_top_k(vectors, vectors.where(F.col("id") % every == 0), k)
