"""Which languages a document is written in, and in what proportions.

Each language has a table of letter trigram likelihoods. A document is taken as a mixture:
every word comes from one language, and expectation-maximisation estimates what part of
the words each language accounts for. Languages are added, largest part first, as long as
they raise the likelihood by more than a penalty for the extra parameter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.llm.sampling import lowest_hashes
from carepulse.llm.words import Words, blocks

UNKNOWN = "und"
# Documents per language that the likelihoods are learned from.
TRAINING_DOCUMENTS = 400
_CELLS = 1 << 16
_ROUNDS = 12
_BYTE = np.arange(256)
_LETTERS = ((_BYTE >= 0x41) & (_BYTE <= 0x5A)) | ((_BYTE >= 0x61) & (_BYTE <= 0x7A)) | (_BYTE >= 0x80)
_RESULT = pa.struct({"lang": pa.string(), "share": pa.float64(), "langs": pa.list_(pa.string())})


def _trigrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The cell of the trigram around each letter byte, and where each word's cells begin.
    Anything but a letter counts as a blank."""
    letters = np.where(_LETTERS[words.data], words.data, 0x20).astype(np.uint32)
    before = np.concatenate([[np.uint32(0x20)], letters[:-1]])
    after = np.append(letters[1:], np.uint32(0x20))
    code = (before << np.uint32(16) | letters << np.uint32(8) | after) * np.uint32(0x9E3779B1)
    counts = words.lengths
    begins = np.cumsum(counts) - counts
    inside = np.arange(int(counts.sum())) + np.repeat(words.starts - begins, counts)
    return (code[inside] >> np.uint32(16)).astype(np.int64), begins


class LanguageModel:
    """Log-likelihoods of trigram cells, one column for each language."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.names = sorted(counts)
        smoothed = [np.log((counts[n] + 0.5) / (counts[n].sum() + 0.5 * _CELLS)) for n in self.names]
        self.table = np.array(smoothed, np.float64).reshape(len(self.names), _CELLS).T.copy()

    def mixtures(self, words: Words) -> list[dict]:
        """Per text: its main language, that language's share of the words, and all
        languages found."""
        cells, begins = _trigrams(words)
        if not self.names or not len(cells):
            return [{"lang": UNKNOWN, "share": 0.0, "langs": []}] * (len(words.bounds) - 1)
        scores = np.add.reduceat(self.table[cells], begins, axis=0)
        best = scores.max(axis=1, keepdims=True)
        likely = np.exp(scores - best)
        return [self._mixture(likely[a:b]) for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]

    def _mixture(self, likely: np.ndarray) -> dict:
        if not len(likely):
            return {"lang": UNKNOWN, "share": 0.0, "langs": []}
        shares, _ = _fit(likely)
        order = np.argsort(-shares, kind="stable")
        chosen, found, score = order[:1], np.ones(1), np.log(np.maximum(likely[:, order[0]], 1e-300)).sum()
        for n in range(2, len(order) + 1):
            wider, fit = _fit(likely[:, order[:n]])
            fit -= 0.5 * (n - 1) * np.log(len(likely)) + n - 1
            if fit <= score:
                break
            chosen, found, score = order[:n], wider, fit
        main = int(np.argmax(found))
        return {
            "lang": self.names[chosen[main]],
            "share": min(1.0, float(found[main])),
            "langs": [self.names[i] for i in chosen],
        }


def _fit(likely: np.ndarray) -> tuple[np.ndarray, float]:
    """Expectation-maximisation of mixture shares from word likelihoods (words x languages)."""
    shares = np.full(likely.shape[1], 1 / likely.shape[1])
    for _ in range(_ROUNDS):
        total = np.maximum(likely @ shares, 1e-300)
        shares = shares * ((1 / total) @ likely) / len(likely)
        shares /= max(shares.sum(), 1e-300)
    return shares, float(np.log(np.maximum(likely @ shares, 1e-300)).sum())


def learn_languages(labelled: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from rows of (doc_id, text, lang); rows without text or lang are ignored. At most
    `per_language` documents of a language are used, chosen by a hash of their id."""
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    chosen = lowest_hashes(labelled, "lang", "doc_id", per_language)

    def count(batches):
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for name in dict.fromkeys(langs):
                total = np.zeros(_CELLS, np.int64)
                for _, words in blocks(batch.column("text").filter(pa.array([x == name for x in langs])), ~_LETTERS, lower=True):
                    total += np.bincount(_trigrams(words)[0], minlength=_CELLS)
                yield pa.RecordBatch.from_pydict({"lang": [name], "counts": [total.tobytes()]})

    counts: dict[str, np.ndarray] = {}
    for row in chosen.select("text", "lang").mapInArrow(count, "lang string, counts binary").toLocalIterator():
        counts[row.lang] = counts.get(row.lang, 0) + np.frombuffer(row.counts, np.int64)
    return LanguageModel(counts)


def has_letter(text: Column) -> Column:
    """Whether a text has any letter; a null text has none."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def language_of(model, text: Column) -> Column:
    """Struct of lang, share and langs for a text column; `model` is a broadcast LanguageModel.
    Null texts and texts without a letter are `und` with share 0."""

    @F.arrow_udf("struct<lang:string,share:double,langs:array<string>>")
    def detect(texts: pa.Array) -> pa.Array:
        out = []
        for _, words in blocks(texts, ~_LETTERS, lower=True):
            out += model.value.mixtures(words)
        return pa.array(out, _RESULT)

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("share"), F.array().cast("array<string>").alias("langs"))
    return F.when(has_letter(text), detect(text)).otherwise(unknown)


def held_out(doc_id: Column) -> Column:
    """One document in three, fixed by its id, is kept out of training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def identify_languages(documents: DataFrame, model: LanguageModel | None = None) -> DataFrame:
    """Add `language` (see language_of) to documents; without a model, learns from those of them
    that have a lang and aren't held out."""
    model = model or learn_languages(documents.where(~held_out(F.col("doc_id"))))
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return documents.withColumn("language", language_of(shared, F.col("text")))


def keep_languages(documents: DataFrame, languages: list[str] | None = None, min_share: float = 0.5) -> DataFrame:
    """The documents of which one of the given languages (any that is known, by default) accounts
    for at least `min_share` of the words. They keep their columns; a missing lang is filled in.

    Texts without a letter are in no language. Where no document has a lang to learn from,
    every text with a letter stays as it is.
    """
    rows = documents.select(F.struct("*").alias("row"), "doc_id", "text", "lang")
    model = learn_languages(rows.where(~held_out(F.col("doc_id"))))
    if not model.names:
        return documents.where(has_letter(F.col("text")))
    # As generated rows, languages are found once, not again for the filter.
    rows = identify_languages(rows, model).select("row", F.explode(F.array("language")).alias("found"))
    found = F.col("found")
    wanted = found["lang"].isin(languages) if languages is not None else F.lit(True)
    kept = rows.where(wanted & (found["share"] > 0) & (found["share"] >= min_share))
    return kept.select(F.col("row").withField("lang", F.coalesce(F.col("row")["lang"], found["lang"])).alias("row")).select("row.*")


def language_report(documents: DataFrame) -> DataFrame:
    """Per document: whether it was held out, its main language and that language's share."""
    found = identify_languages(documents.select("doc_id", "text", "lang"))
    return found.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("language")["lang"].alias("lang_pred"),
        F.col("language")["share"].alias("score"),
        F.col("language")["langs"].alias("langs"),
    )
