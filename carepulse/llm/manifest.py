"""A Merkle tree over a dataset, by which any row can be proved to belong to it, unchanged.

Rows are leaves, ordered by id within their source; every 16 consecutive nodes are hashed to
one of the next level. The roots of all sources are the leaves of a last tree, whose root stands
for the whole dataset. A row is proved by the digests beside its way to the root.

Every node is labelled with the interval of leaf ranks that it covers. At a level nodes cover
16 times as much as below, so a node finds its parent by the interval's bucket at that level,
and its siblings are what is left of the parent's interval without its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.operators.running import with_rank
from carepulse.sources.storage import written_step

FAN_OUT = 16
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
_PATH = "array<struct<before:string,after:string>>"


def _digest(data: Column) -> Column:
    return F.sha2(data.cast("binary"), 256)


def leaf_digest(fields: list[str | Column]) -> Column:
    """Digest of a row's fields, each with its length in bytes so that no two rows look alike;
    null is a dash."""
    parts = []
    for field in fields:
        value = (F.col(field) if isinstance(field, str) else field).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return _digest(F.concat(*parts))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the digests beside its path."""
    return F.aggregate(path, leaf, lambda node, step: _digest(F.concat(step["before"], node, step["after"])))


def proof_digest(path: Column) -> Column:
    """One digest of all digests beside a path, from the leaf up and from left to right."""
    return _digest(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """Hash each group's leaves up to one node. `leaves` and every level above have group, low,
    high (the ranks covered, high not included) and digest; those above also their children."""
    levels = [leaves]
    while True:
        bucket = F.floor(F.col("low") / FAN_OUT ** len(levels)).alias("bucket")
        parents = levels[-1].groupBy("group", bucket).agg(
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.array_sort(F.collect_list(F.struct("low", "high", "digest"))).alias("children"),
        )
        # Only a group that is down to one node has a single child at its start.
        parents = parents.where((F.col("low") > 0) | (F.size("children") > 1))
        parents = parents.withColumn("digest", _digest(F.array_join("children.digest", "")))
        level = written_step(parents)
        if level.isEmpty():
            return levels
        levels.append(level)


def _roots(levels: list[DataFrame]) -> DataFrame:
    """The topmost node of each group."""
    firsts = [nodes.where("low = 0").select("group", "digest", F.lit(depth).alias("depth")) for depth, nodes in enumerate(levels)]
    return reduce(DataFrame.unionAll, firsts).groupBy("group").agg(F.max_by("digest", "depth").alias("digest"))


def _with_paths(levels: list[DataFrame]) -> DataFrame:
    """The leaves with `root` and `path`: for each level from the leaf up, the digests before
    and after the node among its parent's children."""
    no_path = F.array().cast(_PATH)

    def joined(nodes: Column) -> Column:
        return F.array_join(F.transform(nodes, lambda node: node["digest"]), "")

    above = levels[-1].withColumns({"root": F.col("digest"), "path": no_path})
    for depth in range(len(levels) - 2, -1, -1):
        parents = above.select(F.struct("group", "bucket", "low", "high", "children", "root", "path").alias("up"))
        up, low, high = F.col("up"), F.col("low"), F.col("high")
        same = F.col("group").eqNullSafe(up["group"]) & (F.floor(low / FAN_OUT ** (depth + 1)) == up["bucket"])
        contained = (up["low"] <= low) & (high <= up["high"])
        before = F.filter(up["children"], lambda node: node["high"] <= F.col("low"))
        after = F.filter(up["children"], lambda node: node["low"] >= F.col("high"))
        step = F.array(F.struct(joined(before).alias("before"), joined(after).alias("after")))
        above = (
            levels[depth]
            .join(parents, same & contained, "left")
            .withColumns(
                {
                    "root": F.coalesce(up["root"], "digest"),
                    "path": F.when(up.isNull(), no_path).otherwise(F.concat(step, up["path"])),
                }
            )
            .drop("up")
        )
    return above


def with_proofs(documents: DataFrame, fields: list[str] = FIELDS, keep: list[str] | None = None) -> DataFrame:
    """The proof of every row that it belongs to the dataset.

    Returns the columns in `keep` (all if not given; those not needed are best left out, since
    rows are sorted) and a struct `proof`: leaf (digest of `fields`), subroot (of the row's
    source), root (of the dataset) and path, which :func:`fold` follows from the leaf to the
    root. Sources are ordered by their bytes, null first; rows by doc_id, null first, then by leaf.
    Equal rows are leaves of their own. A kept column named `proof` is replaced.
    """
    kept = [F.col(f"`{c}`") for c in documents.columns if c != "proof" and (keep is None or c in keep)]
    leaves = documents.select(
        F.col("source").alias("group"), F.col("doc_id").alias("id"), leaf_digest(fields).alias("digest"), F.struct(*kept).alias("row")
    )
    ranked = with_rank(written_step(leaves), ["id", "digest"], ["group"])
    ranked = ranked.withColumns({"low": F.col("rank") - 1, "high": F.col("rank")}).drop("id", "rank")
    sources = _levels(written_step(ranked))

    tops = with_rank(_roots(sources).withColumnRenamed("group", "source"), ["source"])
    tops = tops.select(F.lit(0).alias("group"), (F.col("rank") - 1).alias("low"), F.col("rank").alias("high"), "digest", "source")
    whole = _levels(written_step(tops))
    tops = written_step(_with_paths(whole).select("source", F.struct("root", "path").alias("top")))

    rows = _with_paths(sources).join(tops, F.col("group").eqNullSafe(F.col("source")))
    proof = F.struct(
        F.col("digest").alias("leaf"),
        F.col("root").alias("subroot"),
        F.col("top")["root"].alias("root"),
        F.concat("path", F.col("top")["path"]).alias("path"),
    )
    return rows.select("row", proof.alias("proof")).select("row.*", "proof")


def verification_report(documents: DataFrame, presented: str) -> DataFrame:
    """Check copies of all rows against the dataset's root.

    `presented` is the column with the leaf digest of each row's copy (see :func:`leaf_digest`).
    Returns per row doc_id, leaf, subroot, root, proof_sha256 (a digest of its proof),
    folded_root (where the copy's digest leads to) and verified, true if that is the root.
    """
    rows = with_proofs(documents, keep=["doc_id", presented])
    proof = F.col("proof")
    rows = rows.withColumn("folded_root", fold(F.col(presented), proof["path"]))
    return rows.select(
        "doc_id",
        proof["leaf"].alias("leaf"),
        proof["subroot"].alias("subroot"),
        proof["root"].alias("root"),
        proof_digest(proof["path"]).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == proof["root"]).alias("verified"),
    )
