"""Chat conversations as training texts of bounded length, with a loss mask.

A conversation is cut between turns, by running sums of tokens. Each window repeats the system turn
in force and some of the latest history, so that answers have their context; repeated text is outside
the loss mask, and every assistant text is inside it exactly once.

Turns are marked by control strings. Where a text contains one, a backslash goes after its first
character; where such a backslash is there already, one more. So texts can't fake a turn, and reading
takes one backslash away again.

Everything is built from DataFrame functions and windows; no window needs a conversation as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelindex.llm.stored import read_table

BEGIN, END = "<|im_start|>", "<|im_end|>\n"
#: First characters and rests of the strings that common chat templates give a meaning.
_CONTROL = r"([<\[])(\\*)(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\])"
_ESCAPED = _CONTROL.replace(r"(\\*)", r"\\(\\*)")
#: A token is a run of letters and digits or another visible character, as a bound from words alone.
_TOKEN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"
TURN_TOKENS = 4
BUDGET = 2048
HISTORY = 512


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(_CONTROL), F.lit(r"$1\\$2$3"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(_ESCAPED), F.lit("$1$2$3"))


def chat_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Training texts from (conv_id, turn, role, text).

    Returns conv_id, window (ascending within a conversation), text, context_chars (the length of the
    repeated part at its start), n_tokens, and loss_spans: start (from 0) and length, in characters, of
    each assistant text. A window has at most `budget` tokens, unless its system turn or another single
    turn takes more than half of it: turns are never cut. Up to `history` tokens of earlier turns are
    repeated, none before a turn that leaves no room for them.

    Null roles and texts count as empty, a null conv_id as an id of its own. Turns with the same number
    follow each other by role and text; repeated rows all stay. Other columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    name = F.regexp_replace(F.regexp_replace(escaped(role), r"\\", r"\\\\"), "\n", r"\\n")
    own = turns.select(
        "conv_id",
        "turn",
        role.alias("role"),
        F.concat(F.lit(BEGIN), name, F.lit("\n")).alias("head"),
        escaped(text).alias("body"),
        (F.regexp_count(text, F.lit(_TOKEN)) + TURN_TOKENS).cast("long").alias("tokens"),
    )
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    is_system = F.col("role") == "system"
    own = own.withColumn("end", F.sum("tokens").over(so_far)).withColumn("begin", F.col("end") - F.col("tokens"))

    # what starts within one stride fits into a window, with the turn that crosses its end set apart if need be
    fresh = max(2, budget - history)
    stride = fresh // 2
    by_begin = Window.partitionBy("conv_id").orderBy("begin")
    shown = F.struct(F.concat("head", "body", F.lit(END)).alias("said"), "role", "begin", "tokens")
    own = own.withColumns(
        {
            "cell": F.floor(F.col("begin") / stride),
            "system": F.last(F.when(is_system, shown), ignorenulls=True).over(by_begin.rowsBetween(Window.unboundedPreceding, -1)),
            "earlier": F.collect_list(shown).over(by_begin.rangeBetween(-history, -1)),
        }
    )
    in_cell = Window.partitionBy("conv_id", "cell").orderBy("begin")
    room = fresh - F.coalesce(F.col("system.tokens"), F.lit(0))
    own = own.withColumn("earlier", F.when(F.col("tokens") <= room, F.col("earlier")).otherwise(F.array()))
    own = own.withColumn("apart", (F.col("end") - F.first("begin").over(in_cell) > room).cast("long"))
    own = own.withColumn("window", 2 * F.col("cell") + F.col("apart"))
    in_window = Window.partitionBy("conv_id", "window").orderBy("begin")
    length = F.char_length("head") + F.char_length("body") + len(END)
    own = own.withColumns(
        {
            "at": F.sum(length).over(in_window.rowsBetween(Window.unboundedPreceding, 0)) - length,
            "first": F.row_number().over(in_window) == 1,
        }
    )

    said = F.filter("earlier", lambda x: x["role"] != "system")
    again = F.when(~is_system, F.concat(F.when(F.col("system").isNotNull(), F.array("system")).otherwise(F.array()), said)).otherwise(said)
    target = F.struct((F.col("at") + F.char_length("head")).alias("start"), F.char_length("body").alias("length"))
    rows = own.select(
        "conv_id",
        "window",
        F.struct("begin", F.concat("head", "body", F.lit(END)).alias("said")).alias("turn"),
        F.when(F.col("first"), F.array_join(F.transform(again, lambda x: x["said"]), "")).alias("context"),
        (F.col("tokens") + F.when(F.col("first"), F.aggregate(again, F.lit(0).cast("long"), lambda n, x: n + x["tokens"])).otherwise(0)).alias("tokens"),
        F.when(F.col("role") == "assistant", target).alias("target"),
    )
    whole = rows.groupBy("conv_id", "window").agg(
        F.max("context").alias("context"),
        F.array_join(F.transform(F.array_sort(F.collect_list("turn")), lambda x: x["said"]), "").alias("fresh"),
        F.sum("tokens").alias("n_tokens"),
        F.array_sort(F.collect_list("target")).alias("targets"),
    )
    before = F.char_length("context")
    spans = F.transform("targets", lambda x: F.struct((x["start"] + before).alias("start"), x["length"].cast("long").alias("length")))
    return whole.select("conv_id", "window", F.concat("context", "fresh").alias("text"), before.alias("context_chars"), "n_tokens", spans.alias("loss_spans"))


def read_back(windows: DataFrame) -> DataFrame:
    """The conversations that the windows hold: conv_id, turns (role, text), and learnt, the texts under the mask.

    Only what isn't repeated counts, in the order of the windows.
    """
    fresh = F.substring(F.col("text"), F.col("context_chars") + 1, F.char_length("text"))
    pieces = F.filter(F.split(fresh, r"\Q" + END + r"\E", -1), lambda x: x != "")
    role = lambda x: unescaped(F.regexp_replace(F.regexp_replace(F.substring_index(x, "\n", 1), r"(?<!\\)((?:\\\\)*)\\n", "$1\n"), r"\\\\", r"\\"))
    rest = lambda x: unescaped(F.substring(x, F.char_length(F.substring_index(x, "\n", 1)) + 2, F.char_length(x)))
    turns = F.transform(pieces, lambda x: F.struct(role(F.substring(x, F.lit(len(BEGIN) + 1), F.char_length(x))).alias("role"), rest(x).alias("text")))
    learnt = F.transform("loss_spans", lambda s: unescaped(F.substring(F.col("text"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    each = windows.select("conv_id", F.struct("window", turns.alias("turns"), learnt.alias("learnt")).alias("part"), F.char_length("text").alias("chars"))
    each = each.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"), F.sum("chars").alias("formatted_chars"))
    return each.select("conv_id", F.flatten("parts.turns").alias("turns"), F.flatten("parts.learnt").alias("learnt"), "formatted_chars")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and describe what is read back from the result."""
    found = read_back(chat_windows(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join("learnt", "")
    return found.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.char_length(learnt).cast("long").alias("loss_chars"),
        F.sha2(learnt.cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )


def formatted_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """`conversation_digests` of the table of conversations."""
    return conversation_digests(read_table(spark, sf_dir, "conversations"))
