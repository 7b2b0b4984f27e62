"""Drop lines that repeat across documents, those of earlier calls included.

What is known of lines is kept as sorted runs of line hashes, in levels: each batch of
documents looks its lines up in the runs and adds a run of its own to the lowest level, and a
level that is full is merged into one run of the next. Runs are bucketed by hash, so a batch is
brought to them and they are never shuffled for it, however many came before.
"""

from __future__ import annotations

import string
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.sources.storage import warehouse, written_step

# The white space stripped from both ends of a line.
BLANKS = " \t\n\x0b\x0c\r"


def text_lines(text: Column) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What is compared of a line: blanks stripped at both ends, A-Z lower-cased."""
    return _lower(F.btrim(line, F.lit(BLANKS)))


def _lower(key: Column) -> Column:
    # For ASCII text lower() changes A-Z alone, and is several times faster.
    ascii_only = F.octet_length(key) == F.length(key)
    return F.when(ascii_only, F.lower(key)).otherwise(F.translate(key, string.ascii_uppercase, string.ascii_lowercase))


def _bound(value: Column, use) -> Column:
    """use(value), with the value computed once, however often `use` refers to it."""
    return F.transform(F.array(value), use)[0]


class LineRuns:
    """Levelled sorted runs of (hash, check, n_docs, keeper): a line, by two hashes, the number of
    documents that a batch found it in, and the doc_id that keeps it, where no earlier run has it.

    Runs stay in `folder`; opening it again goes on with them.
    """

    KEY = ["hash", "check"]
    _RUN = "hash bigint, check bigint, n_docs bigint, keeper bigint"
    _STATE = "written bigint, buckets int, runs array<struct<level:int,name:string>>"

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None, fan_in: int = 4):
        self.spark, self.folder, self.fan_in = spark, folder, fan_in
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.written = 0
        self.runs: list[tuple[int, str]] = []  # (level, name)
        try:
            state = spark.read.schema(self._STATE).json(f"{folder}/index").orderBy(F.desc("written")).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        else:
            self.written, self.buckets = state.written, state.buckets
            self.runs = [(run.level, run.name) for run in state.runs]

    def _run(self, name: str) -> DataFrame:
        """A run as a table that Spark knows to be bucketed. Its catalog entry is only needed for this."""
        table = f"line_run_{uuid.uuid4().hex}"
        location = f"{self.folder}/{name}".replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {table} ({self._RUN}) USING parquet "
            f"CLUSTERED BY (hash, check) SORTED BY (hash, check) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        run = self.spark.table(table)
        self.spark.sql(f"DROP TABLE {table}")
        return run

    def _write(self, run: DataFrame, level: int) -> None:
        name, table = f"run-{self.written:05d}-{uuid.uuid4().hex[:8]}", f"line_run_{uuid.uuid4().hex}"
        run = run.select(*self.KEY, "n_docs", "keeper")
        run.write.bucketBy(self.buckets, *self.KEY).sortBy(*self.KEY).option("path", f"{self.folder}/{name}").saveAsTable(table)
        self.spark.sql(f"DROP TABLE {table}")
        self.written += 1
        self.runs.append((level, name))

    def _joined(self, lines: DataFrame) -> DataFrame:
        """Lines (one row each) with what each run has of them: n_docs_<i> and keeper_<i>."""
        for i, (_, name) in enumerate(self.runs):
            run = self._run(name).select(*self.KEY, F.col("n_docs").alias(f"n_docs_{i}"), F.col("keeper").alias(f"keeper_{i}"))
            lines = lines.join(run.hint("merge"), self.KEY, "left")
        return lines

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (doc_id, hash, check, first): a row for each place of a line, of which
        one in each document is the first. Lines that no run has are kept by their largest doc_id."""
        own = lines.groupBy(*self.KEY).agg(F.count_if("first").alias("n_docs"), F.max("doc_id").alias("own_keeper"))
        known = F.coalesce(*[F.col(f"n_docs_{i}") for i in range(len(self.runs))], F.lit(None).cast("long"))
        self._write(self._joined(own).withColumn("keeper", F.when(known.isNull(), F.col("own_keeper"))), 0)
        level = 0
        while len(full := [name for at, name in self.runs if at == level]) >= self.fan_in:
            # Read as plain files: a union of bucketed tables would be grouped within each of them.
            merged = self.spark.read.schema(self._RUN).parquet(*[f"{self.folder}/{name}" for name in full])
            merged = merged.groupBy(*self.KEY).agg(F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper"))
            self.runs = [run for run in self.runs if run[0] != level]
            level += 1
            self._write(merged, level)
        # The new state counts once its one row is written.
        state = self.spark.createDataFrame([(self.written, self.buckets, self.runs)], self._STATE)
        state.coalesce(1).write.mode("append").json(f"{self.folder}/index")

    def repeated(self, lines: DataFrame, min_docs: int) -> DataFrame:
        """Those of the lines (hash, check) that all runs together found in enough documents, with their keepers."""
        found = self._joined(lines.select(*self.KEY).distinct())
        n_docs = sum((F.coalesce(f"n_docs_{i}", F.lit(0)) for i in range(len(self.runs))), F.lit(0))
        keeper = F.coalesce(*[F.col(f"keeper_{i}") for i in range(len(self.runs))])
        return found.where(n_docs >= min_docs).select(*self.KEY, keeper.alias("keeper"))


def _line_places(documents: DataFrame, min_chars: int) -> DataFrame:
    """A row for each place of a line with a key of enough characters: doc_id, text_hash, place (from
    0), hash and check of the key, and whether it is the key's first row in the document."""
    keys = F.transform(F.transform(text_lines(F.col("text")), lambda line: F.btrim(line, F.lit(BLANKS))), _lower)
    placed = F.filter(F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("place"))), lambda line: F.length(line["key"]) >= min_chars)
    hashed = F.transform(
        placed,
        lambda line: F.struct(F.xxhash64(line["key"]).alias("hash"), F.xxhash64(F.lit(1), line["key"]).alias("check"), line["place"].alias("place")),
    )

    def marked(lines: Column) -> Column:
        def mark(line: Column, i: Column) -> Column:
            last = F.get(lines, i - 1)
            again = (last["hash"] == line["hash"]) & (last["check"] == line["check"])
            return line.withField("first", ~F.coalesce(again, F.lit(False)))

        return F.transform(lines, mark)

    # Sorted by hash, so that equal lines of a document are neighbours.
    lines = _bound(F.sort_array(hashed), marked)
    # The text is hashed before its lines become rows, not once for each of them.
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), lines.alias("lines"))
    return texts.select("doc_id", "text_hash", F.explode("lines").alias("line")).select("doc_id", "text_hash", "line.*")


def drop_repeated_lines(
    documents: DataFrame, min_docs: int = 3, min_chars: int = 20, batches: int = 4, runs: LineRuns | None = None
) -> DataFrame:
    """Documents without lines that repeat: a line whose key has at least `min_chars`
    characters and occurs in at least `min_docs` documents stays only in the one that keeps it
    (every time it stands there).

    Documents go to the runs in `batches` parts, from the largest doc_ids down, so a line is kept by
    the largest doc_id that has it. With `runs` of earlier calls, their documents count as well,
    and a line that they have stays with them. Returns each document's columns as a struct
    `row`, with the shortened text, and n_lines (before) and n_dropped. Texts that lose nothing stay
    as they are, null included. Each row counts as a document of its own; rows without a doc_id keep all their lines.
    """
    spark = documents.sparkSession
    runs = runs or LineRuns(spark, f"{warehouse(spark)}/line-runs/{uuid.uuid4().hex}")
    bounds = documents.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)
    batch = sum((F.when(F.col("doc_id") >= bound, 0).otherwise(1) for bound in bounds), F.lit(0))
    lines = written_step(_line_places(documents, min_chars).withColumn("batch", batch))
    for part in range(batches):
        runs.add(lines.where(F.col("batch") == part))

    repeated = written_step(runs.repeated(lines, min_docs))
    lost = lines.join(repeated, LineRuns.KEY).where(F.col("doc_id") != F.col("keeper"))
    lost = lost.groupBy("doc_id", "text_hash").agg(F.collect_set("place").alias("lost"))

    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")).join(lost, ["doc_id", "text_hash"], "left")
    text = F.col("row")["text"]

    def kept(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "lost")
        return F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n")

    shortened = F.when(F.col("lost").isNull(), text).otherwise(_bound(text_lines(text), kept))
    return rows.select(
        F.col("row").withField("text", shortened).alias("row"),
        F.size(text_lines(text)).cast("long").alias("n_lines"),
        F.coalesce(F.size("lost"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def line_report(documents: DataFrame) -> DataFrame:
    """Per document: lines before, lines dropped, and a digest of the text that stays."""
    kept = drop_repeated_lines(documents.select("doc_id", "text"))
    digest = F.sha2(F.coalesce("row.text", F.lit("")).cast("binary"), 256)
    return kept.select("row.doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))
