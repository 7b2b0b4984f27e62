"""Merkle proofs against a plain tree, and against changed rows."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from carepulse.llm import manifest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each leaf the siblings on its way up."""
    ways: list[list[str]] = [[] for _ in leaves]
    nodes = [(digest, [i]) for i, digest in enumerate(leaves)]
    while len(nodes) > 1:
        parents = []
        for k in range(0, len(nodes), 16):
            run = nodes[k : k + 16]
            for j, (_, below) in enumerate(run):
                for i in below:
                    ways[i] += [d for n, (d, _) in enumerate(run) if n != j]
            parents.append((sha(*[d for d, _ in run]), [i for _, below in run for i in below]))
        nodes = parents
    return nodes[0][0], ways


def test_proofs_match_a_plain_tree_and_find_changed_rows(spark):
    dice = random.Random(6)
    sizes = {None: 1, "": 16, "a": 17, "Ä": 300, "z": 5}
    rows = [(s, dice.choice(["en", None]), dice.choice(["", None, "É Text", "long " * 900])) for s, n in sizes.items() for _ in range(n)]
    rows = [(i, s, lang, None if text is None else len(text), text) for i, (s, lang, text) in enumerate(dice.sample(rows, len(rows)))]
    schema = "doc_id bigint, source string, lang string, n_chars bigint, text string"
    # Extra columns named like those that the tree uses.
    df = spark.createDataFrame(rows, schema).withColumns({"row": F.lit(1), "digest": F.lit("x"), "proof": F.lit(2), "group": F.lit(3)})
    shown = df.withColumn("shown", manifest.leaf_digest(["doc_id", "source", "lang", "n_chars", F.lower("text")]))
    got = {r.doc_id: r for r in manifest.verification_report(shown, "shown").collect()}

    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    groups = {s: sorted(r for r in rows if r[1] == s) for s in order}
    trees = {s: plain_tree([leaf(r) for r in groups[s]]) for s in order}
    root, tops = plain_tree([trees[s][0] for s in order])
    assert len(got) == len(rows)
    for s, top in zip(order, tops, strict=True):
        for row, way in zip(groups[s], trees[s][1], strict=True):
            r = got[row[0]]
            assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (leaf(row), trees[s][0], root, sha(*way, *top))
            assert r.verified == (row[4] is None or row[4] == row[4].lower()) == (r.folded_root == root)


def test_equal_rows_a_single_row_and_no_rows(spark):
    one = spark.createDataFrame([(None, None, None, None, None)], "doc_id bigint, source string, lang string, n_chars bigint, text string")
    proof = manifest.with_proofs(one).first().proof
    assert proof.leaf == proof.subroot == proof.root == leaf((None,) * 5) and proof.path == []
    many = one.union(one).union(one)
    assert [r.proof.root for r in manifest.with_proofs(many).collect()] == [plain_tree([leaf((None,) * 5)] * 3)[0]] * 3
    assert manifest.with_proofs(one.limit(0)).count() == 0
