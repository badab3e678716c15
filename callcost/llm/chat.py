"""Chat formatting of reply trees.

Messages answer one another, so a tree holds as many conversations as it has leaves. Every path
from the root to a leaf is found by self-joins that double their reach: when each message knows
its ancestor 1, 2, 4, ... steps up, a path of n messages is complete after log2(n) joins. The
branches of a tree are ranked by the sum of their messages' scores, and each chosen one becomes
one text:

    <|im_start|>role
    text<|im_end|>

with a loss mask: the places of the assistant's texts, in characters. Inside texts ``<|`` is
written ``<\\|``, and each ``<\\|`` that is there already gets one more backslash, so no text can
end its turn or open another, and reading back gives exactly what was written.

Defined results: null texts and roles are written as empty ones, null scores count as zero; equal
scores go to the smaller leaf; a message whose parent is missing is a root; of rows that repeat a
message id the smallest counts; messages that answer each other in a circle have no root and so
no branch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from callcost.config import scratch_root

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"


def escape_text(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _replaced(text: Column, pairs: list[tuple[str, str]]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def escape_role(role: Column) -> Column:
    return _replaced(F.coalesce(role, F.lit("")), [("%", "%25"), ("\n", "%0A"), ("<", "%3C")])


def unescape_role(role: Column) -> Column:
    return _replaced(role, [("%3C", "<"), ("%0A", "\n"), ("%25", "%")])


def linear_messages(rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                    text: str = "text") -> DataFrame:
    """Conversations stored turn by turn, as trees in which each row answers the one before it."""
    order = W.partitionBy("tree_id").orderBy("turn", "role", "text")
    return (
        rows.select(F.col(conv_id).alias("tree_id"), F.col(turn).alias("turn"), F.col(role).alias("role"),
                    F.col(text).alias("text"))
        .withColumn("message_id", F.row_number().over(order).cast("long"))
        .select("tree_id", "message_id", (F.col("message_id") - 1).alias("parent_id"), "role", "text",
                F.lit(0.0).alias("score"))
    )


def branches(messages: DataFrame) -> DataFrame:
    """``(tree_id, leaf_id, message_id, height)``: every root-to-leaf path, ``height`` 0 at the leaf."""
    scratch_root(messages.sparkSession)
    ids = messages.select("tree_id", "message_id")
    ups = messages.select("tree_id", "message_id", F.col("parent_id").alias("up")).join(
        ids.withColumnRenamed("message_id", "up"), ["tree_id", "up"], "left_semi").checkpoint(eager=True)
    answered = ups.select("tree_id", F.col("up").alias("message_id"))
    paths = ids.join(answered, ["tree_id", "message_id"], "left_anti").select(
        "tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("height"))
    roots = ids.join(ups, ["tree_id", "message_id"], "left_anti").checkpoint(eager=True)
    most = ids.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0

    reach = 1
    while reach < most and not ups.isEmpty():
        further = paths.join(ups, ["tree_id", "message_id"]).select(
            "tree_id", "leaf_id", F.col("up").alias("message_id"), (F.col("height") + reach).alias("height"))
        paths = paths.unionByName(further).checkpoint(eager=True)
        next_up = ups.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("next"))
        ups = ups.join(next_up, ["tree_id", "up"]).select(
            "tree_id", "message_id", F.col("next").alias("up")).checkpoint(eager=True)
        reach *= 2
    rooted = paths.join(roots, ["tree_id", "message_id"], "left_semi").select("tree_id", "leaf_id")
    return paths.join(rooted, ["tree_id", "leaf_id"], "left_semi")


def format_trees(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The ``per_tree`` best branches of every tree, each as one text.

    ``messages`` has ``tree_id, message_id, parent_id, role, text, score``. Returns ``(tree_id,
    leaf_id, rank, score, formatted, loss_spans)``; a loss span is ``(start, length)`` in
    characters of ``formatted``, from 0.
    """
    # Inside a struct, a missing id equals another one.
    named = messages.withColumn("tree_id", F.struct("tree_id"))
    unique = named.groupBy("tree_id", "message_id").agg(
        F.min(F.struct("parent_id", "role", "text", "score")).alias("m")).select("tree_id", "message_id", "m.*")
    paths = branches(unique).join(unique, ["tree_id", "message_id"])
    best = W.partitionBy("tree_id").orderBy(F.desc("branch_score"), "leaf_id")
    chosen = (
        paths.groupBy("tree_id", "leaf_id").agg(F.sum(F.coalesce("score", F.lit(0.0))).alias("branch_score"))
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= per_tree)
    )
    head = F.concat(F.lit(TURN_START), escape_role(F.col("role")), F.lit("\n"))
    turns = paths.select("tree_id", "leaf_id", "height", "role", head.alias("head"), escape_text(F.col("text")).alias("body"))
    so_far = W.partitionBy("tree_id", "leaf_id").orderBy(F.desc("height"))
    length = F.length("head") + F.length("body") + len(TURN_END)
    start = F.sum(length).over(so_far) - F.length("body") - len(TURN_END)
    learned = F.when(F.col("role") == LEARNED_ROLE, F.struct(start.alias("start"), F.length("body").alias("length")))
    placed = turns.select(
        "tree_id", "leaf_id", F.struct(
            (-F.col("height")).alias("at"), F.concat("head", "body", F.lit(TURN_END)).alias("turn"),
            learned.alias("span")).alias("t"))
    whole = placed.groupBy("tree_id", "leaf_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    return whole.join(chosen, ["tree_id", "leaf_id"]).select(
        "tree_id.tree_id", "leaf_id", "rank", F.col("branch_score").alias("score"), F.array_join("t.turn", "").alias("formatted"),
        F.filter("t.span", lambda s: s.isNotNull()).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The ``(role, text)`` turns of a formatted conversation."""
    def turn(part: Column) -> Column:
        end = F.instr(part, "\n")
        role = F.substr(part, F.lit(len(TURN_START) + 1), end - len(TURN_START) - 1)
        return F.struct(unescape_role(role).alias("role"), unescape_text(F.substr(part, end + 1)).alias("text"))

    parts = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as it was before it was escaped."""
    cut = lambda s: unescape_text(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"]))
    return F.array_join(F.transform(loss_spans, cut), "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What a reader finds in formatted conversations: turns, learned text and lengths, as digests."""
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = formatted.select("tree_id", "formatted", turns.alias("turns"),
                            learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    return read.select(
        F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
