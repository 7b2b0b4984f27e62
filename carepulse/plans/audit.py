"""Values in the raw tables that would silently distort scores and joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.numeric import col
from carepulse.functions.text import state_code
from carepulse.sources import read_table, write_table

# Columns that hold a fraction; above 1 a percent was keyed in.
FRACTIONS = (
    ("practice_leads", "medicare_pct"),
    ("markets", "ancillary_adoption"),
    ("trials", "projected_margin"),
    ("mso_contracts", "mso_fee_pct"),
    ("mso_contracts", "churn_probability"),
    ("practice_loans", "monthly_rate"),
)
# Tables whose state must be one of the rated states.
STATES = ("practice_leads", "markets", "research_sites", "mso_contracts")
# Columns that refer to the id of a row in another table.
REFERENCES = (
    ("task_events", "task_id", "tasks", "task_id"),
    ("tasks", "depends_on", "tasks", "task_id"),
    ("trials", "site_id", "research_sites", "site_id"),
    ("practice_loans", "lead_id", "practice_leads", "lead_id"),
    ("trial_plans", "trial_id", "trials", "trial_id"),
)


def raw_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and bad values per audited column, and write every bad row's table, column,
    problem, value and id as the table `raw_data_faults`, to have them corrected.

    Problems: a fraction above 1 ('percent'), a state that is not rated ('unknown_state'; case and
    outer spaces don't matter), an id without its row ('orphan'). Rows count as delivered.
    """

    def faults(table: str, column: str, problem: str, rows: DataFrame) -> DataFrame:
        row_id = col(read_table(spark, data_dir, table).columns[0])
        return rows.select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(problem).alias("problem"),
            col(column).cast("string").alias("value"),
            row_id.cast("long").alias("row_id"),
        )

    found = [faults(t, c, "percent", read_table(spark, data_dir, t).where(col(c) > 1)) for t, c in FRACTIONS]
    states = read_table(spark, data_dir, "state_ratings").select(col("state").alias("_known"))
    for table in STATES:
        rows = read_table(spark, data_dir, table).where(col("state").isNotNull())
        found.append(faults(table, "state", "unknown_state", rows.join(states, state_code("state") == col("_known"), "left_anti")))
    for table, column, other, key in REFERENCES:
        ids = read_table(spark, data_dir, other).select(col(key).alias("_known"))
        rows = read_table(spark, data_dir, table).where(col(column).isNotNull())
        found.append(faults(table, column, "orphan", rows.join(ids, col(column) == col("_known"), "left_anti")))
    written = write_table(reduce(DataFrame.unionAll, found), "raw_data_faults", source=data_dir)

    audited = [(t, c, "percent") for t, c in FRACTIONS] + [(t, "state", "unknown_state") for t in STATES]
    audited += [(t, c, "orphan") for t, c, _, _ in REFERENCES]
    missing = [
        read_table(spark, data_dir, t)
        .agg(F.count_if(col(c).isNull()).alias("n_missing"))
        .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.lit(p).alias("problem"), "n_missing")
        for t, c, p in audited
    ]
    bad = written.groupBy("table_name", "column_name", "problem").agg(F.count("*").alias("n_bad"))
    return reduce(DataFrame.unionAll, missing).join(bad, ["table_name", "column_name", "problem"], "left").fillna(0, ["n_bad"])


def _count_sql(table: str, column: str, problem: str, is_bad: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{problem}' AS problem,
  count(*) FILTER (WHERE {column} IS NULL) AS n_missing,
  count(*) FILTER (WHERE {column} IS NOT NULL AND {is_bad}) AS n_bad FROM {table}"""


RAW_DATA_AUDIT_SQL = " UNION ALL ".join(
    [_count_sql(t, c, "percent", f"{c} > 1") for t, c in FRACTIONS]
    + [_count_sql(t, "state", "unknown_state", "upper(trim(state)) NOT IN (SELECT state FROM state_ratings)") for t in STATES]
    + [_count_sql(t, c, "orphan", f"{c} NOT IN (SELECT {k} FROM {o})") for t, c, o, k in REFERENCES]
)
