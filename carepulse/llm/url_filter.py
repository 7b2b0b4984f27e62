"""Allow or block URLs by rules on host and path, and by their likeness to judged URLs.

Two character models, one of allowed and one of blocked URLs, are learned from the URLs that
rules decide. They predict each character from up to five before it; a context that was
seen rarely leans on the next shorter one (Witten-Bell smoothing). Any other URL is judged
by the difference of its log-likelihoods per character, against a limit set on judged URLs
that the models have not seen. All judged URLs take part: four fifths are counted, the others
set the limit. Counts are kept by hash, so the models stay the same size however many URLs there are.
"""

from __future__ import annotations

import math
import string
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (host and path prefix, verdict)
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
ORDER = 5
VERDICTS = ("allow", "block")
# Places for counts of character runs; runs with equal hashes share one.
SLOTS = 2**20
_START = "\x02"


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host, up to ? or #; empty for a URL without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits (as a struct of rule and verdict), or null. A rule fits its host
    and all subdomains where the path starts with the rule's path."""
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        name, slash, rest = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith("." + name) & path.startswith(slash + rest)
        fitting = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


class UrlModel:
    """Judges a URL by next-character probabilities among allowed and among blocked ones.

    `counts` has a row per verdict and slot: how often the slot's character runs occur (runs), how
    often a character follows them (followed), and how many different ones do (kinds)."""

    def __init__(self, counts: pa.Table, limit: float = 0.0):
        self.limit = limit
        # The last slot stays empty, for contexts that would begin before the URL.
        self.runs, self.followed, self.kinds = (np.zeros((len(VERDICTS), SLOTS + 1), "float32") for _ in range(3))
        verdicts, slots = counts["verdict"].to_numpy(), counts["slot"].to_numpy()
        for i, verdict in enumerate(VERDICTS):
            own = verdicts == verdict
            for name in ("runs", "followed", "kinds"):
                getattr(self, name)[i, slots[own]] = counts[name].to_numpy()[own]

    def score(self, url: str | None) -> float:
        """Log-likelihood ratio of allowed to blocked per character; 0 for an empty URL."""
        if not url:
            return 0.0
        contexts, runs = [], []
        before = [0, zlib.crc32(_START.encode())]  # hashes of what precedes a character, shortest first
        for character in url:
            code = character.encode()
            ending = [zlib.crc32(code, h) for h in before]
            missing = [SLOTS] * (ORDER + 1 - len(before))
            contexts.append([h % SLOTS for h in before] + missing)
            runs.append([h % SLOTS for h in ending] + missing)
            before = [0, *ending[:ORDER]]
        followed, kinds = self.followed[:, contexts].astype("float64"), self.kinds[:, contexts].astype("float64")
        seen = np.minimum(self.runs[:, runs], followed)
        p = np.full(followed.shape[:2], 1 / 256)
        for n in range(ORDER + 1):
            total = followed[..., n] + kinds[..., n]
            p = np.where(total > 0, (seen[..., n] + kinds[..., n] * p) / np.maximum(total, 1), p)
        allow, block = np.log(p).sum(axis=1)
        return float(allow - block) / len(url)

    def calibrate(self, scored: list[tuple[float, float, int, int]]) -> None:
        """Set the limit that separates judged URLs best, each verdict counting half; without URLs of
        both verdicts it stays as it is. `scored` has ascending ranges of scores: lowest, highest,
        and how many allowed and blocked URLs have them."""
        allowed, blocked = sum(s[2] for s in scored), sum(s[3] for s in scored)
        if not allowed or not blocked:
            return
        below, best = 0.0, (0.0, -math.inf)
        for (_, score, allow, block), after in zip(scored, [s[0] for s in scored[1:]] + [math.inf], strict=True):
            below += block / blocked - allow / allowed
            best = max(best, (below, (score + min(after, score + 1)) / 2))
        self.limit = best[1] if best[0] > 0 else self.limit


def url_score(url: Column, model: Broadcast[UrlModel]) -> Column:
    """The model's score of a URL."""

    @F.pandas_udf("double")
    def score(urls: pd.Series) -> pd.Series:
        return urls.map(model.value.score).astype("float64")

    return score(url)


def learn_urls(judged: DataFrame) -> UrlModel:
    """Learn from all rows of (url, verdict), copies counting once. A fifth of the URLs, chosen by
    hash, only sets the limit. What is collected is bounded by SLOTS and by the ranges of scores."""
    urls = judged.where("url <> ''").distinct()
    sets_limit = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    text = F.concat(F.lit(_START), "url")
    ends = F.sequence(F.lit(2), F.length(text))
    runs = F.flatten(
        F.transform(
            ends,
            lambda end: F.transform(
                F.sequence(F.lit(0), F.least(F.lit(ORDER), end - 1)), lambda back: F.substring(text, end - back, back + 1)
            ),
        )
    )
    counted = urls.where(~sets_limit).select("verdict", F.explode(runs).alias("run")).groupBy("verdict", "run").count()

    def at(run: Column, **values: Column) -> Column:
        slot = (F.crc32(run) % SLOTS).alias("slot")
        return F.struct(slot, *[values.get(c, F.lit(0)).cast("long").alias(c) for c in ("runs", "followed", "kinds")])

    context = F.col("run").substr(F.lit(1), F.length("run") - 1)
    entries = F.array(at(F.col("run"), runs=F.col("count")), at(context, followed=F.col("count"), kinds=F.lit(1)))
    slots = counted.select("verdict", F.inline(entries)).groupBy("verdict", "slot")
    model = UrlModel(slots.agg(*[F.sum(c).alias(c) for c in ("runs", "followed", "kinds")]).toArrow())

    shared = judged.sparkSession.sparkContext.broadcast(model)
    scored = urls.where(sets_limit).select("verdict", url_score(F.col("url"), shared).alias("score"))
    ranges = scored.groupBy(F.floor(F.col("score") * 4096).alias("range")).agg(
        F.min("score"), F.max("score"), *[F.count_if(F.col("verdict") == v) for v in VERDICTS]
    )
    model.calibrate([tuple(r)[1:] for r in ranges.orderBy("range").collect()])
    return model


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Per page: page_id, host, path, the rule that decides it (else null), verdict (allow or
    block) and the models' score (null where a rule decides).

    A null URL, or one without ://, has an empty host and path, which no rule fits. An empty URL
    scores 0; where no URL of one verdict is known, all scores lean to the other.
    """
    spark = pages.sparkSession
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    model = spark.sparkContext.broadcast(learn_urls(rows.where("rule is not null").select("url", "rule.verdict")))

    unjudged = F.when(F.col("rule").isNull(), F.col("url"))
    rows = rows.withColumn("score", F.when(F.col("rule").isNull(), url_score(unjudged, model)))
    verdict = F.when(F.col("score") >= model.value.limit, "allow").otherwise("block")
    return rows.select(
        "page_id", "host", "path", F.col("rule")["rule"].alias("rule"), F.coalesce(F.col("rule")["verdict"], verdict).alias("verdict"), "score"
    )
