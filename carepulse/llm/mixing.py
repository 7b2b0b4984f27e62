"""Mix document sources to target weights.

The mix is dealt out in blocks of equally many words. Sainte-Laguë apportionment gives
every source a whole number of blocks, and again every shard of a source; each shard
then takes that many blocks of its documents, which stand in a seeded random order.
Only word counts move; a source is split into shards of bounded size, so that one
source with most of the documents is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.sources.storage import cut_lineage

BLOCK_WORDS = 32
SHARD_WORDS = 250_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    for blank in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(blank), F.lit(" "))
    # Plain splitting takes half the time of counting matches of a pattern.
    words = F.array_remove(F.split(text, " "), "")
    return F.coalesce(F.size(words), F.lit(0)).cast("long")


def _text_hash() -> Column:
    """Tells rows with the same doc_id apart by their texts, and a missing doc_id from 0."""
    return F.xxhash64("text", F.col("doc_id").isNull())


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, repeats: int = 2
) -> DataFrame:
    """Target words of each source from rows of (source, size).

    Sources in order of their names, null last, get the weights in turn and share
    `share` times all words. No target exceeds `repeats` times its source; what that
    leaves over goes to the other sources by weight. Returns source, source_size, target.
    """
    names, everything = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(names) - 1) % len(weights)
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
    limit = F.col("source_size") * F.lit(float(repeats))
    # Sources reach their limits in this order as the amount per weight rises.
    order = Window.orderBy(limit / F.col("weight"), F.col("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    spent = F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    sources = sources.withColumns(
        {"limit": limit, "place": F.row_number().over(order), "level": (total - spent) / left}
    )
    free = F.when(F.col("limit") > F.col("level") * F.col("weight"), F.struct("place", "level"))
    level = F.min(free).over(everything)["level"]
    target = F.when(level.isNull(), F.col("limit")).otherwise(F.least("limit", level * F.col("weight")))
    return sources.withColumn("target", target).select("source", "source_size", "target")


def _shard_quotas(sized: DataFrame, block: int, repeats: int) -> DataFrame:
    """Blocks that each shard takes: a source's blocks go to its shards by the highest
    quotients size / (2 * blocks so far + 1), starting just below the exact shares."""
    shards = sized.groupBy("source", "shard").agg(
        F.sum("size").alias("shard_size"), F.first("source_size").alias("source_size"), F.first("target").alias("target")
    )
    of_source = Window.partitionBy("source")
    seats = F.round(F.col("target") / block).cast("long")
    sure = F.greatest(F.lit(0), F.floor(seats * F.col("shard_size") / F.col("source_size")) - 1)
    shards = shards.where("source_size > 0").withColumn("sure", sure).withColumn("open", seats - F.sum("sure").over(of_source))
    bids = shards.withColumn("more", F.explode(F.array(*map(F.lit, range(4)))))
    quotient = F.col("shard_size") / (2 * (F.col("sure") + F.col("more")) + 1)
    won = F.row_number().over(of_source.orderBy(quotient.desc(), "shard", "more")) <= F.col("open")
    quotas = bids.withColumn("won", won.cast("long")).groupBy("source", "shard", "shard_size")
    quotas = quotas.agg((F.first("sure") + F.sum("won")).alias("quota"))
    blocks = F.ceil(F.col("shard_size") / block)
    return quotas.select(
        "source", "shard", blocks.alias("blocks"), F.least("quota", repeats * blocks).alias("quota")
    )


def mix_sources(
    documents: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    repeats: int = 2,
    seed: int = 0,
    block: int = BLOCK_WORDS,
) -> DataFrame:
    """What the mix takes of each document, from columns doc_id, source and text.

    Returns doc_id, text_hash, size (words), source_size, target (of its source), taken (words, repeats
    counted) and pieces: the word ranges to take, one for each repeat. A source comes within
    a few blocks of its target. The same documents and seed give the same mix. Null and
    wordless texts have size 0 and are never taken; null is a source of its own.
    """
    sizes = cut_lineage(documents.select("doc_id", _text_hash().alias("text_hash"), "source", word_count(F.col("text")).alias("size")))
    targets = source_targets(sizes, weights, share, repeats)
    # Null sources must meet in joins, so the key is a struct-free pair of text and flag.
    key = [F.col("source").isNull().alias("unnamed"), F.coalesce("source", F.lit("")).alias("source")]
    targets = targets.select(*key, "source_size", "target")
    shard = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.greatest(F.lit(1), F.ceil(F.col("source_size") / SHARD_WORDS)))
    sized = sizes.select("doc_id", "text_hash", "size", *key).join(targets, ["unnamed", "source"])
    sized = sized.withColumn("source", F.struct("unnamed", "source")).drop("unnamed").withColumn("shard", shard)
    quotas = _shard_quotas(sized, block, repeats)

    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id", "text_hash")
    stop = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    placed = sized.withColumn("stop", stop).join(quotas, ["source", "shard"], "left")
    # Every block is taken quota / blocks times; the rest is one run of blocks from a
    # seeded start, which goes on at the shard's beginning when it passes the end.
    whole, rest = F.floor(F.col("quota") / F.col("blocks")), F.col("quota") % F.col("blocks")
    begin = F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), F.col("blocks"))
    start = F.col("stop") - F.col("size")

    def piece(first: Column, last: Column) -> Column:
        a, b = F.greatest(start, first * block), F.least(F.col("stop"), last * block)
        return F.struct((a - start).cast("long").alias("start"), (b - start).cast("long").alias("stop"))

    runs = [piece(begin, F.least(begin + rest, F.col("blocks"))), piece(F.lit(0), begin + rest - F.col("blocks"))]
    all_of_it = F.struct(F.lit(0).cast("long").alias("start"), F.col("size").alias("stop"))
    pieces = F.concat(F.array_repeat(all_of_it, whole.cast("int")), F.array(*runs))
    pieces = F.filter(F.coalesce(pieces, F.array()), lambda p: p["stop"] > p["start"])
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + p["stop"] - p["start"])
    return placed.withColumn("pieces", pieces).select(
        "doc_id", "text_hash", "size", "source_size", "target", taken.alias("taken"), "pieces"
    )


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: the columns of `documents`, one row for each piece taken, whose text is
    cut to the piece's words (with the white space after them). Rows that repeat a doc_id each have
    pieces of their own."""
    row_id = F.coalesce("doc_id", F.lit(0)).alias("id")

    def numbered(rows: DataFrame) -> DataFrame:
        """Equal rows get numbers; which of them has which is all the same."""
        return rows.withColumn("number", F.row_number().over(Window.partitionBy("id", "text_hash").orderBy("text_hash")))

    taken = numbered(mix_sources(documents, **options).select(row_id, "text_hash", "size", "pieces")).withColumnRenamed("number", "copy")
    rows = numbered(documents.select(row_id, _text_hash().alias("text_hash"), F.struct("*").alias("row")))
    # Numbers are compared as a range, not as a key, so that texts stay in the task where they were numbered.
    rows = rows.join(taken, ["id", "text_hash"]).where(F.col("number").between(F.col("copy"), F.col("copy")))
    rows = rows.select("row", "size", F.explode("pieces").alias("piece"))
    text, piece = F.col("row")["text"], F.col("piece")
    words = F.split(F.ltrim(text), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    cut = F.array_join(F.slice(words, (piece["start"] + 1).cast("int"), (piece["stop"] - piece["start"]).cast("int")), "")
    whole = piece["stop"] - piece["start"] == F.col("size")
    text = F.when(whole, text).otherwise(cut)
    return rows.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns])


def mixture_report(documents: DataFrame) -> DataFrame:
    """Per document: its words, its source's words and target, and the words taken."""
    return mix_sources(documents).drop("pieces", "text_hash")
