"""Acquisition-lead jobs: the lead book and the reports built on it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.functions.numeric import col, num, pmt, ratio
from carepulse.functions.text import state_code, state_group, tone, trim_text
from carepulse.operators import aggregates
from carepulse.operators.enrichment import LEAD_COLUMNS, enrich_leads
from carepulse.operators.export import export_csv, read_csv
from carepulse.operators.reports import Measure, kpi_report
from carepulse.operators.scoring import score_states
from carepulse.plans import _sql as q
from carepulse.plans.places import STATE_BOARD_SQL
from carepulse.sources import read_table, source_tag, warehouse, write_table
from carepulse.sources.schemas import PRACTICE_LEADS


def _leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "practice_leads")


def lead_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lead with its deal economics and acquisition score (not written)."""
    return enrich_leads(_leads(spark, data_dir))


def lead_deal_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every lead and write the lead book keyed by lead_id, input columns kept.

    A rerun replaces the table. Returns the key and derived columns.
    """
    written = write_table(lead_book(spark, data_dir), "lead_deal_book", source=data_dir)
    return written.select("lead_id", *LEAD_COLUMNS)


_P = f"(CASE WHEN {q.n('asking_price')} <> 0 THEN {q.n('asking_price')} ELSE est_price END)"

LEAD_BOOK_SQL = f"""
SELECT lead_id, state, deal_status, practice_name, acquired, ebitda_margin, revenue_per_patient, revenue_per_provider,
  estimated_purchase_price, debt_required, seller_note, cash_required, optimized_revenue, optimized_ebitda,
  payback_years, value_after_optimization, value_creation_multiple, partner_a_value, partner_b_value,
  acquisition_score, dscr, owner_motivation, succession_issue, strategic_fit, financial_fit, clinical_fit,
  data_quality, valuation_multiple, estimated_ebitda, estimated_revenue, asking_price
FROM (
SELECT *,
  price * 0.78e0 AS debt_required,
  {q.n('asking_price')} * 0.1e0 AS seller_note,
  price * 0.22e0 AS cash_required,
  {q.n('estimated_revenue')} * 1.15e0 AS optimized_revenue,
  opt AS optimized_ebitda,
  CASE WHEN opt > 0 THEN {q.fixed('price / opt', 1)} ELSE 'NA' END AS payback_years,
  opt * 6e0 AS value_after_optimization,
  {q.r('opt * 6e0', 'price')} AS value_creation_multiple,
  opt * 6e0 * 0.5e0 AS partner_a_value,
  opt * 6e0 * 0.5e0 AS partner_b_value,
  {q.score(
      q.norm('ebitda_margin', 0.05, 0.25) + ' * 18e0 + '
      + q.norm(q.n('estimated_revenue'), 1000000, 7000000) + ' * 10e0 + '
      + q.norm(q.n('medicare_pct'), 0.25, 0.65) + ' * 12e0 + '
      + q.norm(q.n('owner_motivation'), 1, 10) + ' * 9e0 + '
      + q.norm(q.n('succession_issue'), 1, 10) + ' * 9e0 + '
      + '(1e0 - ' + q.norm(
          f"(CASE WHEN {q.n('valuation_multiple')} <> 0 THEN {q.n('valuation_multiple')} "
          f"ELSE {q.r(q.n('asking_price'), q.n('estimated_ebitda'))} END)", 3, 7) + ') * 10e0 + '
      + q.norm(q.n('strategic_fit'), 40, 100) + ' * 12e0 + '
      + q.norm(q.n('financial_fit'), 30, 100) + ' * 10e0 + '
      + q.norm(q.n('clinical_fit'), 40, 100) + ' * 6e0 + '
      + q.norm(q.n('data_quality'), 20, 100) + ' * 4e0')} AS acquisition_score,
  {q.r('opt', q.pmt('price * 0.78e0', '0.09e0 / 12e0', '84e0') + ' * 12e0')} AS dscr
FROM (
  SELECT *, {_P} AS price FROM (
    SELECT *,
      {q.r(q.n('estimated_ebitda'), q.n('estimated_revenue'))} AS ebitda_margin,
      {q.r(q.n('estimated_revenue'), q.n('active_patients'))} AS revenue_per_patient,
      {q.r(q.n('estimated_revenue'), q.n('providers'))} AS revenue_per_provider,
      {q.n('estimated_ebitda')} * (CASE WHEN {q.n('valuation_multiple')} <> 0 THEN {q.n('valuation_multiple')}
                                   ELSE 3.5e0 END) AS estimated_purchase_price,
      {q.n('estimated_ebitda')} * (CASE WHEN {q.n('valuation_multiple')} <> 0 THEN {q.n('valuation_multiple')}
                                   ELSE 3.5e0 END) AS est_price,
      {q.n('estimated_revenue')} * 0.2e0 AS opt
    FROM practice_leads)))
"""

LEAD_DEAL_BOOK_SQL = f"SELECT lead_id, {', '.join(LEAD_COLUMNS)} FROM ({LEAD_BOOK_SQL})"


def total_asking_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total asking price of all leads (missing prices count as 0)."""
    return aggregates.total(_leads(spark, data_dir), "asking_price")


TOTAL_ASKING_PRICE_SQL = f"SELECT coalesce(sum({q.n('asking_price')}), 0e0) AS total FROM practice_leads"


def average_asking_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average asking price over all leads, a lead without a price counting as 0."""
    return aggregates.average(_leads(spark, data_dir), "asking_price")


AVERAGE_ASKING_PRICE_SQL = f"SELECT coalesce(avg({q.n('asking_price')}), 0e0) AS average FROM practice_leads"


def deal_status_tones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads and asking price per display tone of the deal status."""
    return (
        _leads(spark, data_dir)
        .select(tone("deal_status").alias("tone"), num("asking_price").alias("_p"))
        .groupBy("tone")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("_p").alias("asking_price"))
    )


DEAL_STATUS_TONES_SQL = f"""
SELECT {q.tone('deal_status')} AS tone, count(*) AS n, sum({q.n('asking_price')}) AS asking_price
FROM practice_leads GROUP BY 1
"""

# The KPIs of the lead book per state: (metric, aggregate, display kind).
LEAD_KPIS = (
    ("cash_required", "sum", "money"),
    ("value_after_optimization", "sum", "money"),
    ("acquisition_score", "avg", "num"),
    ("ebitda_margin", "avg", "pct"),
)


def lead_kpis_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI report of the lead book per state: one row per metric with its value and
    display text (money, percent or plain number)."""
    book = lead_book(spark, data_dir).withColumn("state", state_group("state"))
    aggs = {"sum": F.sum, "avg": F.avg}
    measures = [Measure(m, aggs[a](num(m)), kind) for m, a, kind in LEAD_KPIS]
    return kpi_report(book, col("state"), measures, name="state")


def lead_financing_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash, debt, seller notes and annual debt service needed to buy the pipeline,
    per cleaned state."""
    book = lead_book(spark, data_dir)
    service = pmt(col("debt_required"), F.lit(0.0075), F.lit(84.0)) * F.lit(12.0)
    return (
        book.select(
            state_group("state").alias("state"),
            "cash_required",
            "debt_required",
            "seller_note",
            service.alias("_service"),
        )
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("n_leads"),
            F.sum("cash_required").alias("cash_required"),
            F.sum("debt_required").alias("debt_required"),
            F.sum("seller_note").alias("seller_note"),
            F.sum("_service").alias("annual_debt_service"),
        )
    )


LEAD_FINANCING_BY_STATE_SQL = f"""
SELECT {q.state_unknown('state')} AS state, count(*) AS n_leads, sum(cash_required) AS cash_required,
       sum(debt_required) AS debt_required, sum(seller_note) AS seller_note,
       sum({q.pmt('debt_required', '0.0075e0', '84e0')} * 12e0) AS annual_debt_service
FROM ({LEAD_BOOK_SQL}) GROUP BY 1
"""


def top_leads_by_state(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k best leads per cleaned state by acquisition score, ties by lead_id.

    A top-k per group: Spark inserts a partial group limit before the shuffle, so
    each map task sends at most k rows per state, even for a state with most leads.
    """
    book = lead_book(spark, data_dir).withColumn("state", state_code("state"))
    book = book.where(col("state").isNotNull() & (col("state") != ""))
    w = Window.partitionBy("state").orderBy(col("acquisition_score").desc(), col("lead_id").asc())
    ranked = book.select("state", "lead_id", "acquisition_score").withColumn("rank", F.row_number().over(w))
    return ranked.where(col("rank") <= k).select("state", "rank", "lead_id", "acquisition_score")


TOP_LEADS_BY_STATE_SQL = f"""
SELECT state, rank, lead_id, acquisition_score FROM (
  SELECT {q.state('state')} AS state, lead_id, acquisition_score,
    CAST(row_number() OVER (PARTITION BY {q.state('state')} ORDER BY acquisition_score DESC, lead_id) AS INTEGER) AS rank
  FROM ({LEAD_BOOK_SQL}) WHERE state IS NOT NULL AND state <> '') WHERE rank <= 5
"""


def lead_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads per ten-point acquisition-score band (100 falls in band 90), every band
    from 0 to 90 present, with its share of all leads."""
    book = lead_book(spark, data_dir)
    band = (F.least(F.floor(col("acquisition_score") / 10), F.lit(9)) * 10).cast("int")
    counts = book.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("n"))
    bands = book.sparkSession.range(0, 100, 10).select(col("id").cast("int").alias("band"))
    total = book.agg(F.count(F.lit(1)).cast("double").alias("_all"), F.lit(1).alias("_one"))
    # Ten bands and a one-row total: both sides are tiny and fixed in size.
    joined = bands.join(F.broadcast(counts), "band", "left").select("band", F.coalesce("n", F.lit(0)).alias("n"))
    with_total = joined.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    return with_total.select("band", "n", ratio(col("n").cast("double"), col("_all")).alias("share"))


LEAD_SCORE_HISTOGRAM_SQL = f"""
WITH c AS (SELECT CAST(least(floor(acquisition_score / 10), 9) * 10 AS INTEGER) AS band, count(*) AS n
           FROM ({LEAD_BOOK_SQL}) GROUP BY 1),
b AS (SELECT CAST(range AS INTEGER) AS band FROM range(0, 100, 10))
SELECT b.band, coalesce(c.n, 0) AS n,
  CASE WHEN sum(coalesce(c.n, 0)) OVER () = 0 THEN 0e0
       ELSE coalesce(c.n, 0) / sum(coalesce(c.n, 0)) OVER () END AS share
FROM b LEFT JOIN c USING (band)
"""

# Valuation multiples of the price grid: 3.0 to 7.0 in steps of 0.5.
SCENARIO_MULTIPLES = tuple(3.0 + 0.5 * i for i in range(9))


def lead_price_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price, cash need, payback and debt coverage of every lead at each multiple of
    the grid (a fixed nine-fold fan-out per lead)."""
    leads = _leads(spark, data_dir)
    grid = F.array(*[F.lit(m) for m in SCENARIO_MULTIPLES])
    rows = leads.select("lead_id", num("estimated_ebitda").alias("_e"), num("estimated_revenue").alias("_r"))
    rows = rows.select("lead_id", "_e", "_r", F.explode(grid).alias("multiple"))
    price = col("_e") * col("multiple")
    opt = col("_r") * F.lit(0.2)
    service = F.lit(12.0) * pmt(F.lit(0.78) * col("price"), F.lit(0.0075), F.lit(84.0))
    return rows.withColumns({"price": price, "_opt": opt}).select(
        "lead_id",
        "multiple",
        "price",
        (F.lit(0.22) * col("price")).alias("cash_required"),
        F.when(col("_opt") > 0, col("price") / col("_opt")).alias("payback_years"),
        F.when(col("price") == 0, F.lit(0.0)).otherwise(col("_opt") / service).alias("dscr"),
    )


LEAD_PRICE_SCENARIOS_SQL = f"""
SELECT lead_id, m AS multiple, e * m AS price, 0.22e0 * (e * m) AS cash_required,
  CASE WHEN o > 0 THEN (e * m) / o END AS payback_years,
  CASE WHEN e * m = 0 THEN 0e0 ELSE o / (12e0 * {q.pmt('0.78e0 * (e * m)', '0.0075e0', '84e0')}) END AS dscr
FROM (SELECT lead_id, {q.n('estimated_ebitda')} AS e, {q.n('estimated_revenue')} * 0.2e0 AS o FROM practice_leads),
     (SELECT 3e0 + 0.5e0 * range AS m FROM range(0, 9))
"""


def lead_state_shortlist(
    spark: SparkSession, data_dir: str, min_score: int = 60, min_state_score: int = 50
) -> DataFrame:
    """High-scoring leads in states with acceptable ratings and no high CPOM risk."""
    book = lead_book(spark, data_dir).select(
        "lead_id", state_code("state").alias("state"), "acquisition_score"
    )
    states = score_states(read_table(spark, data_dir, "state_ratings")).where(
        (col("state_score") >= min_state_score) & ~F.coalesce(col("cpom_risk") == "High", F.lit(False))
    )
    # One row per state: Spark broadcasts it while it is small.
    return book.where(col("acquisition_score") >= min_score).join(
        states.select("state", "state_score"), "state"
    ).select("lead_id", "state", "acquisition_score", "state_score")


LEAD_STATE_SHORTLIST_SQL = f"""
SELECT b.lead_id, s.state, b.acquisition_score, s.state_score
FROM ({LEAD_BOOK_SQL}) b JOIN ({STATE_BOARD_SQL}) s ON {q.state('b.state')} = s.state
WHERE b.acquisition_score >= 60 AND s.state_score >= 50 AND coalesce(s.cpom_risk <> 'High', true)
"""

# Columns of the CSV lead book, in file order.
CSV_COLUMNS = ["lead_id", "practice_name", "state", "acquisition_score", "cash_required", "payback_years"]


def lead_book_csv_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Export the lead book as CSV files with minimal quoting into a fresh folder (one
    header line per file), and return the files read back with their schema."""
    book = lead_book(spark, data_dir).select(*CSV_COLUMNS)
    if path is None:
        run = uuid.uuid4().hex[:12]
        path = f"{warehouse(spark)}/exports/lead_book_csv/{source_tag(data_dir)}/{run}"
    export_csv(book, path)
    schema = book.schema
    return read_csv(spark, path, schema)


def lead_dedupe_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads with their match key parts (see :func:`carepulse.operators.dedupe.match_key`)."""
    from carepulse.operators.dedupe import with_match_key

    return with_match_key(_leads(spark, data_dir))


def lead_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every lead entered more than once to its surviving lead (the smallest
    lead_id of its practice) and write the map."""
    from carepulse.operators.dedupe import survivor_map

    mapping = survivor_map(_leads(spark, data_dir))
    return write_table(mapping, "lead_survivor_map", source=data_dir)


def _practice_name_key(x: str) -> str:
    collapsed = f"regexp_replace(regexp_replace(lower({x}), '[.,]', '', 'g'), '[\\s\\pZ]+', ' ', 'g')"
    words = f"string_split({q.trim(collapsed)}, ' ')"
    dropped = (
        f"(CASE WHEN {words}[-1] IN ('pc', 'llc') THEN list_slice({words}, 1, len({words}) - 1) ELSE {words} END)"
    )
    return f"array_to_string(list_transform({dropped}, lambda w: CASE WHEN w = 'med' THEN 'medicine' ELSE w END), ' ')"


LEAD_DEDUPE_SQL = f"""
WITH k AS (SELECT lead_id, {_practice_name_key('practice_name')} AS nk, upper({q.trim('state')}) AS sk,
                  lower({q.trim('city')}) AS ck FROM practice_leads),
g AS (SELECT nk, sk, ck, min(lead_id) AS survivor_id, count(*) AS c FROM k
      WHERE nk IS NOT NULL AND sk IS NOT NULL AND ck IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1)
SELECT k.lead_id, g.survivor_id FROM k JOIN g USING (nk, sk, ck)
"""

__all__ = [
    "CSV_COLUMNS",
    "LEAD_COLUMNS",
    "PRACTICE_LEADS",
    "average_asking_price",
    "deal_status_tones",
    "lead_book",
    "lead_book_csv_export",
    "lead_deal_book",
    "lead_dedupe",
    "lead_financing_by_state",
    "lead_kpis_by_state",
    "lead_price_scenarios",
    "lead_score_histogram",
    "lead_state_shortlist",
    "top_leads_by_state",
    "total_asking_price",
]


def lead_match_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match leads to practices already under MSO contract and to other leads despite
    spelling differences in practice names (case, punctuation, abbreviations, legal
    forms, word order, misspellings, one word more or less). Contracts match within the
    state, leads within the city.

    Returns lead_id, source ('mso_contract' or 'lead'), match_id (the smallest matching
    id), match_name, method ('name_key', 'phonetic', 'added_word' or 'missing_word'),
    match_key (place and key shared by all candidates of the match), a 0-1 edit-distance similarity of the two names
    and the number of candidates sharing the key.
    """
    from carepulse.operators.dedupe import fuzzy_keys, match_names
    from carepulse.sources.storage import cut_lineage

    probes = fuzzy_keys(
        _leads(spark, data_dir).select(col("lead_id").alias("_id"), col("practice_name").alias("_name"), "state", "city"),
        "_name",
        "state",
    ).where(col("_name_key") != "")
    # Keys are computed once and reused by both matches.
    city = F.upper(trim_text("city")).alias("_city")
    probes = cut_lineage(probes.select("_id", "_name", "_place", city, "_name_key", "_sound_key"))
    local = probes.withColumn("_place", F.concat("_place", F.lit("|"), "_city"))
    contracts = fuzzy_keys(
        read_table(spark, data_dir, "mso_contracts").select(
            col("contract_id").alias("_id"), col("client_name").alias("_name"), "state"
        ),
        "_name",
        "state",
    ).where(col("_name_key") != "")
    return match_names(probes, contracts, False, "mso_contract").unionByName(
        match_names(local, local, True, "lead")
    )


def lead_pipeline_by_deal_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The acquisition funnel per deal status as typed ('Unknown' when missing): its
    display tone, leads, total asking price and cash required, and the mean
    acquisition score over all its leads."""
    book = lead_book(spark, data_dir)
    return book.groupBy(aggregates.typed_group_key(book, "deal_status").alias("deal_status")).agg(
        F.first(tone("deal_status")).alias("tone"),
        F.count(F.lit(1)).alias("n_leads"),
        F.sum(num("asking_price")).alias("asking_price"),
        F.sum("cash_required").alias("cash_required"),
        F.avg(col("acquisition_score").cast("double")).alias("mean_acquisition_score"),
    )


LEAD_PIPELINE_BY_DEAL_STATUS_SQL = f"""
SELECT {q.unknown('deal_status')} AS deal_status, any_value({q.tone('deal_status')}) AS tone, count(*) AS n_leads,
       sum({q.n('asking_price')}) AS asking_price, sum(cash_required) AS cash_required,
       avg(acquisition_score::DOUBLE) AS mean_acquisition_score
FROM ({LEAD_BOOK_SQL}) GROUP BY 1
"""
