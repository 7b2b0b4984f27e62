"""Format conversations as training texts of bounded length.

A conversation is cut into windows of whole turns by the prefix sums of its turns' tokens.
Each window opens with what it repeats: the system turn and a few turns just before it. Only
new assistant turns are trained on, so every one counts once.

Prefix sums are taken within stretches of a conversation and then over stretches, so a
conversation of any length is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEGIN, TEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Strings that steer chat models; texts must not contain them as they are.
CONTROL = r"<\||</?s>|\[/?INST\]|<</?SYS>>"
BUDGET = 2048
_STRETCH = 256


def escape(text: Column) -> Column:
    """Double backslashes, and put one after the first character of each control string."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, f"(?={CONTROL})(.)", "$1\\\\")


def unescape(text: Column) -> Column:
    """Undo escape()."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def turn_tokens(text: Column) -> Column:
    """Estimated tokens of a turn: one for four characters, and three for its marks."""
    return F.ceil(F.length(text) / 4) + 3


def _placed_turns(conversations: DataFrame) -> DataFrame:
    """Turns with their place in the conversation and the tokens before them."""
    turns = conversations.where("conv_id is not null").select(
        "conv_id",
        F.coalesce("turn", F.lit(-1)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    turns = turns.withColumns({"stretch": F.floor(F.col("turn") / _STRETCH), "tokens": turn_tokens(F.col("text"))})
    order = Window.partitionBy("conv_id", "stretch").orderBy("turn", "role", "text")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    turns = turns.withColumns({"place": F.row_number().over(order), "stop": F.sum("tokens").over(upto)})
    sums = turns.groupBy("conv_id", "stretch").agg(F.count("*").alias("n"), F.sum("tokens").alias("sum"))
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        "conv_id",
        "stretch",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("turns_before"),
        F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("tokens_before"),
    )
    place = F.col("place") + F.col("turns_before")
    start = F.col("stop") - F.col("tokens") + F.col("tokens_before")
    return turns.join(sums, ["conv_id", "stretch"]).select(
        "conv_id",
        place.alias("place"),
        "role",
        "text",
        "tokens",
        start.alias("start"),
        ((place == 1) & (F.col("role") == "system")).alias("is_system"),
    )


def format_conversations(conversations: DataFrame, budget: int = BUDGET, history_turns: int = 2) -> DataFrame:
    """Cut conversations into formatted windows.

    Returns conv_id, window (rising), formatted, n_repeated (turns at the start that earlier
    windows had) and loss (start and length, in characters of `formatted`, of each text to train on).

    New turns of a window take less than half the budget, unless one turn alone is longer than a
    quarter: it gets a window of its own. Repeated turns besides the system turn take up to a
    quarter. Null roles and texts are empty, null turns come first, equal turns are ordered by
    role and text, and rows without a conv_id are left out.
    """
    step = budget // 4
    # A long turn fills its step, so the turn after it always falls in a later step.
    window = 2 * F.floor(F.col("start") / step) + (F.col("tokens") >= step).cast("int")
    turns = _placed_turns(conversations).withColumn("window", window)
    windows = turns.groupBy("conv_id", "window").agg(F.min("place").alias("first"), F.min("start").alias("first_start"))
    wanted = F.array_distinct(F.array(F.lit(1), *[F.col("first") - back for back in range(1, history_turns + 1)]))
    wanted = windows.select(
        "conv_id", "window", "first", "first_start", F.explode(F.filter(wanted, lambda p: (p > 0) & (p < F.col("first")))).alias("place")
    )
    near = (F.col("place") >= F.col("first") - history_turns) & (F.col("start") >= F.col("first_start") - step)
    repeated = wanted.join(turns.drop("window"), ["conv_id", "place"]).where(F.col("is_system") | near)
    fields = ["conv_id", "window", "place", "role", "text"]
    both = turns.select(*fields, F.lit(False).alias("old")).unionByName(repeated.select(*fields, F.lit(True).alias("old")))

    text = F.concat(F.lit(BEGIN), escape(F.col("role")), F.lit(TEXT))
    turn = F.struct(
        "place", "old", text.alias("head"), escape(F.col("text")).alias("body"), ((F.col("role") == "assistant") & ~F.col("old")).alias("train")
    )
    grouped = both.groupBy("conv_id", "window").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    tail = END + "\n"
    ends = F.aggregate(
        "turns",
        F.array(F.lit(0).cast("long")),
        lambda done, t: F.concat(done, F.array(F.element_at(done, -1) + F.length(t["head"]) + F.length(t["body"]) + len(tail))),
    )
    spans = F.transform(
        "turns",
        lambda t, i: F.struct(
            t["train"].alias("train"),
            (F.get("ends", i) + F.length(t["head"])).alias("start"),
            F.length(t["body"]).cast("long").alias("length"),
        ),
    )
    loss = F.transform(F.filter("spans", lambda s: s["train"]), lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length")))
    formatted = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(tail))), "")
    return grouped.withColumn("ends", ends).withColumn("spans", spans).select(
        "conv_id", "window", formatted.alias("formatted"), F.size(F.filter("turns", lambda t: t["old"])).alias("n_repeated"), loss.alias("loss")
    )


def read_turns(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: per window its new turns (role and text) and the texts that are
    trained on, all unescaped."""
    parts = F.split("formatted", rf"\Q{END}\E\n", -1)
    parts = F.slice(parts, F.col("n_repeated") + 1, F.size(parts) - 1 - F.col("n_repeated"))
    turns = F.transform(
        parts,
        lambda p: F.struct(
            unescape(F.substring_index(F.substr(p, F.lit(len(BEGIN) + 1)), TEXT, 1)).alias("role"),
            unescape(F.substr(p, F.instr(p, TEXT) + len(TEXT))).alias("text"),
        ),
    )
    trained = F.transform("loss", lambda s: unescape(F.substr(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return windows.select("conv_id", "window", "formatted", turns.alias("turns"), trained.alias("trained"))


def formatting_report(conversations: DataFrame) -> DataFrame:
    """Per conversation, as read back from its formatted windows: number and digest of turns,
    length and digest of all text trained on, and the length of all windows."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    windows = read_turns(format_conversations(conversations)).select(
        "conv_id",
        F.size("turns").alias("n"),
        F.length("formatted").alias("chars"),
        F.struct("window", F.array_join(lines, "").alias("turns"), F.array_join("trained", "").alias("trained")).alias("part"),
    )
    whole = windows.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.array_sort(F.collect_list("part")).alias("parts")
    )
    turns, trained = F.array_join(F.col("parts")["turns"], ""), F.array_join(F.col("parts")["trained"], "")
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained.cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )


