"""How well the scores and chances that the business relies on foretold what happened."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.numeric import col
from carepulse.operators.running import with_running
from carepulse.plans.leads import LEAD_BOOK_SQL, lead_book
from carepulse.sources import read_table


def ranking_quality(outcomes: DataFrame) -> DataFrame:
    """Per predictor, its true and false outcomes and auc: the share of pairs of a true and a
    false row in which the true one has the greater prediction, an equal one counting half.

    `outcomes` has predictor, prediction and outcome (boolean); rows with a null are left out.
    auc is null without true or without false rows. Rows are counted per distinct prediction;
    the false ones below each are a running total, so no pairs are formed.
    """
    known = outcomes.where(col("outcome").isNotNull() & col("prediction").isNotNull())
    whole = "decimal(19,0)"
    counts = known.groupBy("predictor", "prediction").agg(
        F.count_if("outcome").cast(whole).alias("n_true"), F.count_if(~col("outcome")).cast(whole).alias("n_false")
    )
    ranked = with_running(counts, ["prediction"], {}, ["predictor"], earlier={"below": ("sum", col("n_false"))})
    # Twice the pairs won, which is a whole number.
    won = col("n_true") * (2 * F.coalesce(col("below"), F.lit(0)) + col("n_false")).cast(whole)
    totals = ranked.groupBy("predictor").agg(F.sum("n_true").alias("n_true"), F.sum("n_false").alias("n_false"), F.sum(won).alias("won"))
    pairs = col("n_true").cast("double") * col("n_false").cast("double")
    return totals.select(
        "predictor",
        col("n_true").cast("long"),
        col("n_false").cast("long"),
        F.when(pairs > 0, col("won").cast("double") / (2 * pairs)).alias("auc"),
    )


PREDICTORS = ("acquisition_score", "churn_probability")


def outcome_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking quality of the acquisition score for deals done, and of the stated churn
    probability for contracts lost: 1 is a perfect ranking, 0.5 no better than chance."""
    score, churn = PREDICTORS
    leads = lead_book(spark, data_dir).select(
        F.lit(score).alias("predictor"), col(score).cast("double").alias("prediction"), col("acquired").alias("outcome")
    )
    contracts = read_table(spark, data_dir, "mso_contracts").select(
        F.lit(churn).alias("predictor"), col(churn).alias("prediction"), col("churned").alias("outcome")
    )
    found = ranking_quality(leads.unionByName(contracts))
    # A predictor without any outcome still has its row.
    both = spark.createDataFrame([(p,) for p in PREDICTORS], "predictor string").join(found, "predictor", "left")
    return both.fillna(0, ["n_true", "n_false"])


OUTCOME_BACKTEST_SQL = f"""
WITH o AS (SELECT 'acquisition_score' AS predictor, acquisition_score::DOUBLE AS p, acquired AS won
           FROM ({LEAD_BOOK_SQL})
           UNION ALL SELECT 'churn_probability', churn_probability, churned FROM mso_contracts),
k AS (SELECT * FROM o WHERE p IS NOT NULL AND won IS NOT NULL)
SELECT predictor, (SELECT count(*) FROM k WHERE k.predictor = x.predictor AND won) AS n_true,
       (SELECT count(*) FROM k WHERE k.predictor = x.predictor AND NOT won) AS n_false,
       (SELECT avg(CASE WHEN t.p > f.p THEN 1e0 WHEN t.p = f.p THEN 0.5e0 ELSE 0e0 END) FROM k t JOIN k f USING (predictor)
        WHERE t.predictor = x.predictor AND t.won AND NOT f.won) AS auc
FROM (VALUES ('acquisition_score'), ('churn_probability')) x(predictor)
"""
