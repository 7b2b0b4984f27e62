"""carepulse: portfolio scoring and KPI reporting for a healthcare operator, on Spark.

The package turns raw exports of a practice-acquisition, clinical-research and
MSO business into scored boards, enriched books and grouped reports. Every job
is a function from DataFrames (or a data folder) to a DataFrame built only from
Spark's built-in expressions, so Catalyst prunes, pushes down and codegens the
same plan on a laptop or on a cluster.

Layout:
    functions/  column-expression rules shared by all jobs (coercion, scores, text)
    sources/    declared table schemas, readers and table writers
    operators/  table-level building blocks (aggregates, scores, enrichments, graphs)
    plans/      the named reporting jobs, each taking (spark, data_dir)
    streaming/  the change-log and campaign-delivery jobs run as Structured Streaming
"""

__version__ = "0.1.0"
