"""Practice-name matching: duplicate leads and leads matching known practices.

Matching is done with keys, never by comparing all pairs: records sharing a key
are grouped by a shuffle on the key, and each record is mapped to one
representative of its group. A group holding a third of all rows is still one
partial aggregate per map task, and the join back is split by adaptive skew
handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions.numeric import ColumnOrName, col
from carepulse.functions.text import trim_text

# Legal-form words dropped from the end of a practice name by the duplicate rule.
DROPPED_SUFFIXES = ("pc", "llc")


def _words(text: Column) -> Column:
    """Lower-cased words of a name, periods and commas removed, spaces collapsed."""
    cleaned = trim_text(F.regexp_replace(F.regexp_replace(F.lower(text), "[.,]", ""), "(?U)\\s+", " "))
    return F.split(cleaned, " ")


def practice_name_key(name: ColumnOrName) -> Column:
    """Duplicate-detection key of a practice name: lower case, no periods or commas,
    single spaces, a final 'pc' or 'llc' dropped, the word 'med' read as 'medicine'."""
    words = _words(col(name))
    last = F.element_at(words, -1)
    trimmed = F.when(
        last.isin(*DROPPED_SUFFIXES), F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0)))
    ).otherwise(words)
    expanded = F.transform(trimmed, lambda w: F.when(w == "med", F.lit("medicine")).otherwise(w))
    return F.when(col(name).isNotNull(), F.array_join(expanded, " "))


def with_match_key(leads: DataFrame) -> DataFrame:
    """Append the key parts of the duplicate rule: name, state and city."""
    return leads.withColumns(
        {
            "_name_key": practice_name_key("practice_name"),
            "_state_key": F.upper(trim_text("state")),
            "_city_key": F.lower(trim_text("city")),
        }
    )


def survivor_map(leads: DataFrame) -> DataFrame:
    """(lead_id, survivor_id) for every lead in a group of two or more leads with equal
    keys; the survivor is the smallest lead_id of the group. A null key part matches
    nothing."""
    keys = ["_name_key", "_state_key", "_city_key"]
    keyed = with_match_key(leads).where(
        col("_name_key").isNotNull() & col("_state_key").isNotNull() & col("_city_key").isNotNull()
    )
    groups = (
        keyed.groupBy(*keys)
        .agg(F.min("lead_id").alias("survivor_id"), F.count(F.lit(1)).alias("_n"))
        .where(col("_n") > 1)
    )
    return keyed.join(groups, keys).select("lead_id", "survivor_id")


# Abbreviations spelled out before names are compared, and designation words that
# carry no identity (legal forms, titles) dropped from practice names.
ABBREVIATIONS = {
    "med": "medicine",
    "ctr": "center",
    "cntr": "center",
    "assoc": "associates",
    "assocs": "associates",
    "fam": "family",
    "hlth": "health",
    "grp": "group",
    "intl": "international",
    "st": "saint",
    "&": "and",
}
DESIGNATIONS = ("pc", "llc", "pllc", "inc", "pa", "md", "do", "ltd", "corp", "co", "the", "of", "and")


def name_tokens(name: ColumnOrName) -> Column:
    """Comparable words of a practice name: lower case, punctuation removed,
    abbreviations spelled out, designation words dropped, sorted and distinct (so
    word order does not matter)."""
    text = F.regexp_replace(F.lower(col(name)), "[.'’]", "")
    text = F.regexp_replace(text, "&", " & ")
    text = F.regexp_replace(text, "[^\\p{L}\\p{N}&]+", " ")
    words = F.split(trim_text(text), " ")
    mapping = F.create_map(*[F.lit(x) for kv in ABBREVIATIONS.items() for x in kv])
    spelled = F.transform(words, lambda w: F.coalesce(F.element_at(mapping, w), w))
    kept = F.filter(spelled, lambda w: (w != "") & ~w.isin(*DESIGNATIONS))
    return F.array_sort(F.array_distinct(kept))


def fuzzy_keys(df: DataFrame, name: str, state: str) -> DataFrame:
    """Append the two match keys: ``_name_key`` (the comparable words) and
    ``_sound_key`` (their Soundex codes, catching misspellings), plus ``_place``, the
    state, within which names are compared."""
    tokens = name_tokens(name)
    return df.withColumns(
        {
            "_place": F.upper(trim_text(state)),
            "_name_key": F.array_join(tokens, " "),
            "_sound_key": F.array_join(F.array_sort(F.transform(tokens, lambda w: F.soundex(w))), " "),
        }
    )


_KEYS = ["_place", "method", "_key"]


def _stacked(records: DataFrame, probes: bool) -> DataFrame:
    """One row per record and match key. Methods in order of preference: the same
    comparable words (name_key), the same Soundex codes of them (phonetic), and the
    same words but for one that only the candidate has (added_word) or lacks
    (missing_word). The last two leave at least two words to compare."""
    words = F.split("_name_key", " ")
    shorter = F.when(F.size(words) > 2, F.transform(words, lambda w: F.array_join(F.array_remove(words, w), " ")))

    def key(rank: int, method: str, value: Column) -> Column:
        return F.struct(F.lit(rank).alias("_rank"), F.lit(method).alias("method"), value.alias("_key"))

    whole, cut = ((2, "added_word"), (3, "missing_word")) if probes else ((3, "missing_word"), (2, "added_word"))
    keys = F.concat(
        F.array(key(0, "name_key", col("_name_key")), key(1, "phonetic", col("_sound_key")), key(*whole, col("_name_key"))),
        F.coalesce(F.transform(shorter, lambda k: key(*cut, k)), F.array()),
    )
    return records.select("_id", "_name", "_place", F.explode(keys).alias("_m")).select("_id", "_name", "_place", "_m.*")


def _per_key(candidates: DataFrame, need_second: bool) -> DataFrame:
    """One row per (place, method, key): the smallest candidate id and its name, the
    number of candidates and, if asked, the second smallest id and its name.
    Aggregates only; no pairs are formed."""
    first = candidates.groupBy(*_KEYS).agg(
        F.min("_id").alias("_m1"), F.count(F.lit(1)).alias("_n"), F.min_by("_name", "_id").alias("_name1")
    )
    if not need_second:
        return first.withColumns({"_m2": F.lit(None).cast("long"), "_name2": F.lit(None).cast("string")})
    second = (
        candidates.join(first.select(*_KEYS, "_m1"), _KEYS)
        .where(col("_id") > col("_m1"))
        .groupBy(*_KEYS)
        .agg(F.min("_id").alias("_m2"), F.min_by("_name", "_id").alias("_name2"))
    )
    return first.join(second, _KEYS, "left")


def match_names(probes: DataFrame, candidates: DataFrame, same_table: bool, source: str) -> DataFrame:
    """Match probe records (_id, _name, _place and both keys) to candidate records of the
    same place, by the first method that finds any (see :func:`_stacked`).

    Each probe gets one row per source: the smallest matching candidate id other than
    itself, the number of candidates sharing its key, and the key itself
    (``match_key``), so the full set of partners is an equi-join on the key away and
    no pairs are ever formed here."""
    table = _per_key(_stacked(candidates, probes=False), need_second=same_table)
    hit = _stacked(probes, probes=True).join(table, _KEYS)
    pick_second = F.lit(same_table) & (col("_id") == col("_m1"))
    found = hit.select(
        col("_id").alias("lead_id"),
        F.struct(
            col("_rank"),
            F.when(pick_second, col("_m2")).otherwise(col("_m1")).alias("match_id"),
            F.when(pick_second, col("_name2")).otherwise(col("_name1")).alias("match_name"),
            col("method"),
            F.concat_ws("|", col("_place"), col("_key")).alias("match_key"),
            col("_name").alias("probe_name"),
            (col("_n") - F.when(F.lit(same_table) & (col("_rank") < 2), F.lit(1)).otherwise(F.lit(0))).alias("n_candidates"),
        ).alias("_hit"),
    ).where(col("_hit.match_id").isNotNull())
    # The preferred method wins: the smallest (rank, ...) struct per probe.
    best = found.groupBy("lead_id").agg(F.min("_hit").alias("_best")).select("lead_id", "_best.*")
    a, b = F.lower(col("probe_name")), F.lower(col("match_name"))
    longest = F.greatest(F.length(a), F.length(b))
    similarity = F.when(longest == 0, F.lit(1.0)).otherwise(F.lit(1.0) - F.levenshtein(a, b) / longest)
    return best.select(
        "lead_id",
        F.lit(source).alias("source"),
        "match_id",
        "match_name",
        "method",
        "match_key",
        similarity.alias("similarity"),
        col("n_candidates").cast("long"),
    )
