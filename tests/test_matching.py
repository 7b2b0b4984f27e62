"""Lead duplicate and fuzzy matching against brute-force comparisons of all pairs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carepulse.operators.dedupe import fuzzy_keys, match_names, practice_name_key, survivor_map
from carepulse.plans.leads import lead_match_fuzzy

# Practice names made up for the test, with the spelling variants seen in exports.
LEADS = [
    (1, "Smith Family Med., P.C.", "tx", "Austin"),
    (2, "smith family medicine", " TX ", "austin "),
    (3, "Smith  Family Medicine LLC", "TX", "Austin"),
    (4, "Smith Family Medicine", "OK", "Austin"),
    (5, "Smyth Family Medicine", "TX", "Dallas"),
    (6, "Family Medicine of Smith", "TX", "Houston"),
    (7, "Lakeside Clinic", None, "Austin"),
    (8, "Lakeside Clinic", None, "Austin"),
    (9, "PC", "TX", "Austin"),
    (10, "Med Center", "NM", "Taos"),
    (11, "Medicine Center", "NM", "Taos"),
]


def test_name_key_rules(spark):
    df = spark.createDataFrame([(n,) for _, n, _, _ in LEADS], "n string")
    got = [r[0] for r in df.select(practice_name_key("n")).collect()]
    assert got[:4] == ["smith family medicine"] * 4
    assert got[8] == "" and got[9] == "medicine center"


def test_survivor_map_matches_brute_force(spark):
    df = spark.createDataFrame(
        [(i, n, s, c, dt.datetime(2024, 1, 1)) for i, n, s, c in LEADS],
        "lead_id long, practice_name string, state string, city string, sourced_at timestamp",
    )
    keyed = {
        r.lead_id: (r.k, r.s, r.c)
        for r in df.select(
            "lead_id",
            practice_name_key("practice_name").alias("k"),
            F.upper(F.trim("state")).alias("s"),
            F.lower(F.trim("city")).alias("c"),
        ).collect()
    }
    expected = {}
    for a, ka in keyed.items():
        if None in ka:
            continue
        group = [b for b, kb in keyed.items() if kb == ka]
        if len(group) > 1:
            expected[a] = min(group)
    got = {r.lead_id: r.survivor_id for r in survivor_map(df).collect()}
    assert got == expected == {1: 1, 2: 1, 3: 1, 10: 10, 11: 10}


def test_fuzzy_matches_are_one_per_lead_and_source(spark):
    probes = fuzzy_keys(
        spark.createDataFrame([(i, n, s) for i, n, s, _ in LEADS], "_id long, _name string, state string"),
        "_name",
        "state",
    ).where(F.col("_name_key") != "")
    out = {(r.lead_id, r.match_id, r.method) for r in match_names(probes, probes, True, "lead").collect()}
    assert (1, 2, "name_key") in out and (2, 1, "name_key") in out
    assert (6, 1, "name_key") in out  # word order does not matter
    assert (5, 1, "phonetic") in out  # Smyth sounds like Smith
    assert not any(lead == 4 for lead, _, _ in out)  # another state
    assert len({lead for lead, _, _ in out}) == len(out)


def test_leads_match_contracts_and_leads_of_their_city(spark, tmp_path):
    # Practices made up for the test.
    leads = [
        (1, "Oak Hill Clinic", "TX", "Austin"),
        (2, "Oak Hill Clinic", "TX", "Dallas"),
        (3, "Oak Hill Clinic LLC", "tx", " austin"),
        (4, "Smyth Family Practice", "TX", "Waco"),
        (5, "River Clinic", "TX", "Waco"),
        (6, None, "TX", "Waco"),
        (7, "Oak Hill Clinic", "OK", None),
    ]
    contracts = [(50, "Oak Hill Clinic Group", "TX"), (51, "Smith Family Practice", "TX"), (52, "River", "TX"), (53, None, None)]
    for name, rows, columns in (
        ("practice_leads", leads, "lead_id long, practice_name string, state string, city string"),
        ("mso_contracts", contracts, "contract_id long, client_name string, state string"),
    ):
        spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/{name}.parquet")
    found = {(r.lead_id, r.source, r.match_id, r.method, r.n_candidates) for r in lead_match_fuzzy(spark, str(tmp_path)).collect()}
    assert found == {
        (1, "mso_contract", 50, "added_word", 1),
        (2, "mso_contract", 50, "added_word", 1),
        (3, "mso_contract", 50, "added_word", 1),
        (4, "mso_contract", 51, "phonetic", 1),
        (1, "lead", 3, "name_key", 1),
        (3, "lead", 1, "name_key", 1),
    }
