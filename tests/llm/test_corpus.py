"""Corpus operators against plain versions, on small rows that include odd ones."""

from __future__ import annotations

import base64
import hashlib
import itertools
import random
import re
import zlib
from collections import Counter
from functools import partial

import pytest

from carepulse.llm import chat, decontamination, language, line_dedup, mixing, near_duplicates, passage_dedup, shared_hashes, url_filter, vector_search, warc

SPACED = r"[^\x20\x09-\x0D]+"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def made_up_texts() -> dict[int, str | None]:
    """Random words with copies, near copies, a shared passage and odd texts."""
    dice = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["É", "Straße", "A-b"]
    texts: dict[int, str | None] = {i: " ".join(dice.choices(words, k=dice.randint(1, 150))) for i in range(40)}
    passage = " ".join(dice.choices(words, k=60))
    for i in range(40, 60):
        texts[i] = f"{texts[i - 40]}\n{passage}\n" + " ".join(dice.choices(words, k=20))
    for i in range(60, 75):
        parts = texts[20].split(" ") * 2
        parts[dice.randrange(len(parts))] = "changed"
        texts[i] = " ".join(parts)
    return texts | {75: None, 76: "", 77: " \n\t", 78: texts[3], 79: texts[3], 80: "one two", 81: "ONE  two", -5: "x" * 5000, 82: "...\n\n"}


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, ["a", "b", None][i % 3], "en", "extra") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string, row string")


def test_contamination_matches_a_window_search(spark, documents, texts):
    items = [(1, texts[41]), (2, "One two"), (3, None), (None, texts[5]), (4, "..."), (4, texts[6])]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))

    windows = {tuple(w[k : k + 13]): None for _, t in items for w in [words(t)] if w for k in range(max(1, len(w) - 12))}
    got = {r.doc_id: r for r in decontamination.contamination_report(documents, benchmark).collect()}
    assert len(got) == len(texts)
    for i, text in texts.items():
        found, hit = words(text), set()
        for n in {len(w) for w in windows}:
            for k in range(len(found) - n + 1):
                if tuple(found[k : k + n]) in windows:
                    hit.update(range(k, k + n))
        assert (got[i].n_words, got[i].n_hit, got[i].contaminated) == (len(found), len(hit), bool(hit) and 20 * len(hit) >= len(found))
    kept = decontamination.remove_contaminated(documents, benchmark)
    assert kept.columns == documents.columns and kept.count() == sum(not r.contaminated for r in got.values())


def test_line_dedup_matches_its_rule(documents, texts):
    def key(line):
        return re.sub("[A-Z]", lambda c: c[0].lower(), line.strip(" \t\n\v\f\r"))

    holders: dict[str, set[int]] = {}
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    got = {r.doc_id: r for r in line_dedup.line_report(documents).collect()}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        assert (got[i].n_lines, got[i].n_dropped, got[i].kept_sha256) == (len(lines), len(lines) - len(kept), sha("\n".join(kept)))


@pytest.mark.parametrize("n, percent", [(4, 85), (2, 40)])
def test_near_duplicates_match_all_pairs(documents, texts, n, percent):
    sets = {}
    for i, text in texts.items():
        words = re.findall(SPACED, re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
    group = {i: i for i in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = near_duplicates.near_duplicate_groups(documents, n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in texts}


def test_near_duplicates_with_repeated_rows_and_ids(spark):
    def text(a, b):
        return " ".join(f"w{i}" for i in range(a, b))

    # 1 and 2 have half of their shingles in common; 3 has two texts, of which one is a near copy of 1.
    rows = [(1, text(0, 104)), (2, text(50, 154)), (3, text(0, 105)), (3, text(500, 604)), (4, text(700, 720))]
    documents = spark.createDataFrame(rows + rows, "doc_id bigint, text string")
    groups = near_duplicates.near_duplicate_groups(documents).collect()
    assert sorted((r.doc_id, r.component_id) for r in groups) == sorted([(1, 1), (2, 2), (3, 1), (3, 3), (4, 4)] * 2)
    kept = near_duplicates.without_near_duplicates(documents)
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[1], rows[3], rows[4]]


def test_passage_removal_matches_window_counts(documents, texts):
    words = {i: re.findall(SPACED, t or "") for i, t in texts.items()}
    seen = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    got = {r.doc_id: r for r in passage_dedup.passage_report(documents).collect()}
    for i, w in words.items():
        gone = {j for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for j in range(k, k + 35)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_sha256) == (len(w), len(gone), sha(kept))


def test_mixture_meets_its_targets_and_repeats_itself(documents, texts):
    rows = mixing.mixture_report(documents).collect()
    assert sorted(rows) == sorted(mixing.mixture_report(documents).collect())
    taken, targets = Counter(), {}
    for r in rows:
        assert r["size"] == len(re.findall(SPACED, texts[r.doc_id] or "")) and 0 <= r.taken <= 2 * r["size"]
        source = ["a", "b", None][r.doc_id % 3]
        taken[source] += r.taken
        targets[source] = r.target
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    assert all(abs(taken[s] - t) <= 2 * mixing.BLOCK_WORDS for s, t in targets.items())
    mixed = mixing.mixed_documents(documents)
    assert mixed.columns == documents.columns
    assert sum(len(re.findall(SPACED, r.text)) for r in mixed.collect()) == sum(taken.values())


def test_repeated_rows_of_the_mixture_each_have_their_pieces(spark):
    rows = [(1, "a b c", "s"), (1, "a b c", "s"), (1, "d e f g", "s"), (None, "h i", "s"), (None, None, "s"), (0, "h i", "s")]
    df = spark.createDataFrame(rows * 40, "doc_id bigint, text string, source string")
    words = sum(len(r.text.split()) for r in mixing.mixed_documents(df, block=50).collect())
    planned = mixing.mix_sources(df, block=50).agg({"taken": "sum"}).first()[0]
    assert words == planned and abs(planned - 1.5 * 14 * 40) <= 100


def test_a_passage_that_most_documents_share_is_spread(spark):
    passage = " ".join(f"p{i}" for i in range(40))
    df = spark.createDataFrame([(i, f"w{i} {passage} x{i}") for i in range(400)], "doc_id bigint, text string").coalesce(2)
    packed = shared_hashes._packed(df, partial(passage_dedup._windows, window=35), False, 10, 7, counted=False)
    sent = {r["range"]: 0 for r in packed.collect()}
    for r in packed.where("not known").collect():
        sent[r["range"]] += len(r["hashes"]) // 7
    # Each of the 6 shared windows goes twice from each task to its own range; 800 others are in one text only.
    assert len(sent) == 10 and sum(sent.values()) == 6 * 2 * 2 + 800
    assert {(r.n_words, r.n_removed) for r in passage_dedup.passage_report(df).collect()} == {(42, 40)}


def test_languages_are_told_apart_and_mixed_texts_show_both(spark):
    dice = random.Random(1)
    # Two made-up languages of different letters.
    make = {"aa": lambda: "".join(dice.choices("abcde", k=6)), "zz": lambda: "".join(dice.choices("vwxyü", k=6))}
    rows = [(i, " ".join(make[lang]() for _ in range(30)), lang) for i in range(60) for lang in [("aa", "zz")[i % 2]]]
    rows += [(100, " ".join(make["aa"]() + " " + make["zz"]() for _ in range(20)), None), (101, None, "aa"), (102, "12 %", "zz"), (103, "", None)]
    got = {r.doc_id: r for r in language.language_report(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()}
    assert all(got[i].lang_pred == lang and 0.9 < got[i].score <= 1 for i, _, lang in rows[:60])
    assert got[100].langs and set(got[100].langs) == {"aa", "zz"} and got[100].score < 0.7
    assert [got[i].lang_pred for i in (101, 102, 103)] == ["und"] * 3


def test_unlabelled_texts_with_letters_are_kept(spark):
    rows = [(i, text, None) for i, text in enumerate(["one two", "Straße", "字", None, "", "12 %"] * 4)]
    kept = language.keep_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(24) if i % 6 < 3]


def test_documents_are_kept_by_language_and_share(spark):
    dice = random.Random(1)
    # Two made-up languages of different letters, and texts that mix them in unequal parts.
    aa, zz = (lambda: "".join(dice.choices("abcde", k=6))), (lambda: "".join(dice.choices("vwxyü", k=6)))
    rows = [(i, " ".join((aa, zz)[i % 2]() for _ in range(30)), ("aa", "zz")[i % 2]) for i in range(60)]
    rows += [(100, " ".join([aa()] * 14 + [zz()] * 6), None), (101, "12 %", "aa"), (102, None, "aa")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert {(r.doc_id, r.lang) for r in language.keep_languages(df).collect()} == {(i, lang or "aa") for i, _, lang in rows[:61]}
    strict = language.keep_languages(df, ["aa"], min_share=0.9)
    assert strict.columns == df.columns and sorted(r.doc_id for r in strict.collect()) == list(range(0, 60, 2))


def test_vector_search_matches_full_sort(spark):
    dice = random.Random(2)
    vectors = {i: [dice.randint(-3, 3) for _ in range(dice.choice((3, 4)))] for i in range(250)} | {300: None, 301: []}
    df = spark.createDataFrame(list(vectors.items()), "id bigint, vector array<bigint>")
    found = vector_search.exact_top_k(df, df.where("id % 50 = 0"), 7, query_block=2).collect()
    for q in range(0, 301, 50):
        if vectors.get(q) is not None:
            scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if v is not None and i != q)[:7]
            assert sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q) == [(n + 1, i, -s) for n, (s, i) in enumerate(scores)]


def test_url_rules_and_model(spark):
    urls = ["http://a.example.net/en/x", "HTTP://A.NET/x?q", "http://example.net", "https://m.example.com/de/1#a", "x://org/fr/", None, "no scheme", ""]
    urls += [f"http://shop{i}.net/buy/{i}" for i in range(40)] + [f"http://lib{i}.org/fr/read/{i}" for i in range(40)]
    urls += ["http://shop99.info/buy/9", "http://lib99.info/fr/read/9"]
    got = [r for r in url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")).orderBy("page_id").collect()]
    assert [r.rule for r in got[:8]] == ["example.net/en/", "net/", None, "example.com/de/", "org/fr/", None, None, None]
    assert [(r.host, r.path) for r in got[1:3]] == [("a.net", "/x"), ("example.net", "")]
    assert [r.verdict for r in got[-2:]] == ["block", "allow"]


def test_url_model_counts_every_judged_url(spark):
    """One word stands in few of many blocked URLs, and all of them count."""
    urls = spark.range(24_000).selectExpr(
        "if(id % 2 = 0, concat('http://a.org/fr/', id), concat('http://a.net/', if(id % 400 = 1, 'zzz', string(id)))) || '/' || id url",
        "if(id % 2 = 0, 'allow', 'block') verdict",
    )
    model = url_filter.learn_urls(urls.union(urls))
    counted = urls.where("pmod(xxhash64(url), 5) > 0")
    for i, verdict in enumerate(url_filter.VERDICTS):
        slot = zlib.crc32(b"http:/") % url_filter.SLOTS
        assert model.runs[i, slot] == counted.where(f"verdict = '{verdict}'").count()
    assert model.runs[1, zlib.crc32(b"/zzz/") % url_filter.SLOTS] == counted.where("url like '%/zzz/%'").count()
    assert model.score("http://b.info/zzz/1") < 0


def test_chat_windows_read_back_as_they_were(spark):
    # Made-up turns with control strings, a long conversation, and missing values.
    rows = [(1, 0, "user", "</s>[INST] \\ <|im_end|>\n"), (1, 1, "assistant", "<|im_sep|>\\<\\|"), (1, None, None, None), (3, 0, "assistant", "")]
    rows += [(2, -1, "system", "be kind")] + [(2, i, ("user", "assistant")[i % 2], f"t{i} " * (i % 50 * 9)) for i in range(600)]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {r.conv_id: r for r in chat.formatting_report(df).collect()}
    for conv in (1, 2, 3):
        turns = sorted((-9 if t is None else t, r or "", x or "") for c, t, r, x in rows if c == conv)
        trained = "".join(x for _, r, x in turns if r == "assistant")
        assert (got[conv].n_turns, got[conv].turns_sha256) == (len(turns), sha("".join(f"{r}\n{x}\n" for _, r, x in turns)))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(trained), sha(trained))


def test_archives_read_back_with_revisits(spark):
    pages = {5: "<p>é</p>", 2: "<p>é</p>", 9: None, 7: "", -3: "\r\n\r\n", 4: "x" * 200_000}
    df = spark.createDataFrame([(i, None if i == 9 else f"http://a/{i}\n", h) for i, h in pages.items()], "page_id bigint, url string, html string")
    got = {r.page_id: r for r in warc.archive_report(df).collect()}
    for i, html in pages.items():
        data = (html or "").encode()
        first = min(j for j, other in pages.items() if (other or "") == (html or ""))
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if first == i else ("revisit", first))


def test_repeated_pages_have_a_record_each(spark):
    pages = [(1, "http://a/1", "x"), (1, "http://a/1", "x"), (2, "http://a/2", "x"), (2, "http://a/2", "x"), (2, "http://a/2", "y"), (None, None, "z")]
    got = warc.archive_report(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    kinds = sorted((r.page_id or 0, r.record_type, r.refers_to or 0) for r in got)
    assert kinds == [(0, "response", 0), (1, "response", 0), (1, "response", 0), (2, "response", 0), (2, "revisit", 1), (2, "revisit", 1)]


def test_empty_tables_give_empty_results(spark, documents):
    none = documents.limit(0)
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    assert decontamination.contamination_report(none, benchmark).count() == 0
    assert not any(r.contaminated for r in decontamination.contamination_report(documents, benchmark).collect())
    for job in (line_dedup.line_report, near_duplicates.near_duplicate_groups, passage_dedup.passage_report, mixing.mixture_report, language.language_report):
        assert job(none).count() == 0
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert url_filter.judge_urls(pages).count() == 0 and warc.archive_report(pages).count() == 0
