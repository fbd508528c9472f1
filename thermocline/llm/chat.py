"""Reply trees as training conversations: choose one root-to-leaf path and format it.

Messages answer one another, so a conversation with edits or alternative
answers is a tree. Repeated self-joins that double the distance they cover find
every message's depth and the score of the path down to it, in as many rounds
as the logarithm of the deepest tree. The best-scored leaf of a tree names the
path, which is walked back up through the same jumps and written as one text
with a mask of what a model should learn to say.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from thermocline.sources.session import materialize

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Break up control strings: ``<|`` becomes ``<\\|``, and one more backslash goes where some are already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape`` exactly."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _climb(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Depth and path score of every node, and the jump tables (1, 2, 4, ... steps up) that found them.

    ``nodes``: ``tree``, ``node``, ``parent`` and ``score``. Nodes on a cycle
    have no root; they stay unfinished and are left out.
    """
    parents = nodes.select("tree", F.col("node").alias("parent"), F.lit(True).alias("known"))
    state = materialize(
        nodes.join(parents, ["tree", "parent"], "left").select(
            "tree", "node", F.when(F.col("known"), F.col("parent")).alias("jump"), "score", F.lit(1).alias("depth")
        )
    )
    levels, unfinished = [], -1
    while (left := state.where("jump is not null").count()) not in (0, unfinished):
        unfinished = left
        levels.append(state.where("jump is not null").select("tree", "node", "jump"))
        above = state.select(
            "tree",
            F.col("node").alias("jump"),
            F.col("jump").alias("next_jump"),
            F.col("score").alias("more_score"),
            F.col("depth").alias("more_depth"),
        )
        # A node that has reached its root is carried on as it is; every other one jumps to a known node.
        climbed = state.where("jump is not null").join(above, ["tree", "jump"]).select(
            "tree",
            "node",
            F.col("next_jump").alias("jump"),
            (F.col("score") + F.col("more_score")).alias("score"),
            (F.col("depth") + F.col("more_depth")).alias("depth"),
        )
        state = materialize(state.where("jump is null").unionByName(climbed))
    return state.where("jump is null").drop("jump"), levels


def best_paths(nodes: DataFrame) -> DataFrame:
    """``tree``, ``node`` and ``depth`` of the messages on each tree's best-scored root-to-leaf path.

    Among equal scores the deeper path wins, then the smaller leaf id.
    """
    reached, levels = _climb(nodes)
    answered = nodes.select("tree", F.col("parent").alias("node")).where("node is not null")
    leaves = reached.join(answered, ["tree", "node"], "left_anti")
    chosen = leaves.groupBy("tree").agg(
        F.min_by("node", F.struct(-F.col("score"), -F.col("depth"), F.col("node"))).alias("node")
    )
    path = chosen
    for level in levels:
        path = materialize(path.unionByName(path.join(level, ["tree", "node"]).select("tree", F.col("jump").alias("node"))))
    return reached.join(path, ["tree", "node"], "left_semi").select("tree", "node", "depth")


def format_reply_trees(
    messages: DataFrame,
    tree_column: str,
    node_column: str,
    parent_column: str,
    role_column: str = "role",
    text_column: str = "text",
    score_column: str | None = None,
) -> DataFrame:
    """One row per tree: ``tree``, ``formatted`` and ``loss_spans`` (start, end; code points).

    A parent that is null or unknown makes its message a root. Without a score
    column each message counts 1, so the longest branch wins; a null score is 0.
    Null texts and roles are empty, line breaks in roles become spaces. Of rows
    that repeat a node id the least by (parent, role, text, score) counts. A
    null tree id is a tree of its own. Messages that only form a cycle are in no path.
    """
    score = F.coalesce(F.col(score_column).cast("double"), F.lit(0.0)) if score_column else F.lit(1.0)
    unique = (
        messages.select(
            F.struct(F.col(tree_column).alias("id")).alias("tree"),
            F.col(node_column).alias("node"),
            F.struct(
                F.col(parent_column).alias("parent"),
                F.coalesce(F.regexp_replace(role_column, r"[\r\n]", " "), F.lit("")).alias("role"),
                F.coalesce(F.col(text_column), F.lit("")).alias("text"),
                score.alias("score"),
            ).alias("message"),
        )
        .groupBy("tree", "node")
        .agg(F.min("message").alias("message"))
    )
    path = best_paths(materialize(unique.select("tree", "node", "message.parent", "message.score")))

    opening = F.concat(F.lit(START), escape(F.col("message.role")), F.lit("\n"))
    turns = unique.join(path, ["tree", "node"]).select(
        "tree",
        "depth",
        (F.col("message.role") == LEARNED_ROLE).alias("learned"),
        F.char_length(opening).alias("lead"),
        F.concat(opening, escape(F.col("message.text")), F.lit(END)).alias("block"),
    )
    before = W.partitionBy("tree").orderBy("depth").rowsBetween(W.unboundedPreceding, -1)
    size = F.char_length("block")
    placed = turns.withColumn("at", F.coalesce(F.sum(size).over(before), F.lit(0))).select(
        "tree",
        F.struct(
            "at",
            "block",
            "learned",
            (F.col("at") + F.col("lead")).alias("start"),
            (F.col("at") + size - len(END)).alias("end"),
        ).alias("turn"),
    )
    turn_list = placed.groupBy("tree").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return turn_list.select(
        F.col("tree.id").alias("tree"),
        F.array_join("turns.block", "").alias("formatted"),
        F.transform(
            F.filter("turns", lambda turn: turn["learned"]),
            lambda turn: F.struct(turn["start"].alias("start"), turn["end"].alias("end")),
        ).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text), unescaped."""
    blocks = F.split(formatted, r"<\|im_end\|>\n", -1)

    def turn(block: Column) -> Column:
        body = F.substring(block, len(START) + 1, 2**31 - 1)
        role = F.substring_index(body, "\n", 1)
        text = body.substr(F.char_length(role) + 2, F.char_length(body))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), turn)


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(
        F.transform(
            loss_spans, lambda span: unescape(formatted.substr(span["start"].cast("int") + 1, (span["end"] - span["start"]).cast("int")))
        ),
        "",
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation (``conv_id``, ``turn``, ``role``, ``text``) and digest what reads back from it.

    Each turn answers the one before it. Turns with equal numbers are ordered
    by role and text; null turn numbers come first.
    """
    order = W.partitionBy("conv_id").orderBy("turn", "role", "text")
    chained = conversations.withColumn("place", F.row_number().over(order)).withColumn(
        "answers", F.when(F.col("place") > 1, F.col("place") - 1)
    )
    formatted = format_reply_trees(chained, "conv_id", "place", "answers")
    turns = F.transform(
        "turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))
    )
    return (
        formatted.withColumn("turns", read_turns(F.col("formatted")))
        .withColumn("learned", learned_text(F.col("formatted"), F.col("loss_spans")))
        .select(
            F.col("tree").alias("conv_id"),
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
            F.char_length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.char_length("formatted").cast("long").alias("formatted_chars"),
        )
    )
