"""Chat training examples: one per assistant reply, with all preceding turns as context.

A turn is formatted as ``<|im_start|>role\\ntext<|im_end|>\\n``. Inside a role or a text, a ``<`` followed
by zero or more backslashes and ``|`` is escaped with one more backslash. This prevents marker injection
and leaves all other text unchanged.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    inline,
    lead,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# A conversation's examples are distributed across tasks in chunks (lanes) of about this many characters.
CHARS_PER_LANE = 16 << 20


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def expand_replies(
    turns: DataFrame, target_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Build one example per reply from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    An example has ``conv_id``, ``n_turns``, the formatted ``text`` that ends with the reply, and the
    loss mask: ``loss_length`` code points from the zero-based ``loss_start``, covering only the reply's
    text. With ``keep_unanswered``, a conversation that does not end in a reply gets an extra example
    with all its turns and a null mask, so that the output contains every turn.

    Every row is a turn, including duplicates. Turns are ordered by ``turn``, nulls last, then by role and
    text. A null role or text is treated as empty, rows with a null ``conv_id`` form one conversation, and
    other columns are ignored. A conversation must fit in one row, since its last example contains all of it.
    Each conversation is formatted and shuffled once, and its examples are then sliced from that transcript.
    """
    transcripts = _build_transcripts(turns, target_role, keep_unanswered)
    examples_per_lane = greatest(lit(1), lit(CHARS_PER_LANE) / col("n_chars")).cast(
        "int"
    )
    is_long = size("cuts") > examples_per_lane
    chunks = (
        transcripts.where(is_long)
        .withColumn("lane", explode(sequence(lit(1), size("cuts"), examples_per_lane)))
        .withColumn("cuts", F.slice("cuts", col("lane"), examples_per_lane))
        .repartition(
            turns.sparkSession.sparkContext.defaultParallelism, "conv_id", "lane"
        )
        .drop("lane")
    )
    exploded = (
        transcripts.where(~is_long)
        .unionByName(chunks)
        .select("conv_id", "transcript", inline("cuts"))
    )
    return exploded.select(
        "conv_id",
        "n_turns",
        left("transcript", "stop").alias("text"),
        "loss_start",
        "loss_length",
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted text into an array of structs with each turn's original ``role`` and ``text``."""

    def parse(turn: Column) -> Column:
        parts = split(substr(turn, lit(len(TURN_START) + 1)), "\n", 2)
        return struct(
            _unescape_role(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return transform(array_remove(split(formatted, re.escape(TURN_END)), ""), parse)


def trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask, or null if it has no mask."""
    return unescape(substr("text", col("loss_start") + 1, "loss_length"))


def incremental_text(target_role: str = "assistant") -> Column:
    """Return the suffix of an example's ``text`` that no shorter example of the same conversation includes."""
    reply_header = f"{TURN_START}{target_role}\n"
    from_previous_reply = when(
        col("loss_start").isNull(), substring_index("text", reply_header, -1)
    ).otherwise(substring_index("text", reply_header, -2))
    is_first = from_previous_reply.startswith(TURN_START)
    return when(is_first, col("text")).otherwise(
        split(from_previous_reply, re.escape(TURN_END), 2)[1]
    )


def _escape_role(role: Column) -> Column:
    """Escape a role and percent-encode its newlines, since the first newline terminates the role."""
    return replace(replace(escape(role), lit("%"), lit("%25")), lit("\n"), lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return unescape(replace(replace(role, lit("%0A"), lit("\n")), lit("%25"), lit("%")))


def _build_transcripts(
    turns: DataFrame, target_role: str, keep_unanswered: bool
) -> DataFrame:
    """Aggregate each conversation into a formatted ``transcript`` and its example boundaries, ``cuts``."""
    filled = turns.selectExpr(
        "conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text"
    )
    escaped = filled.repartition("conv_id").withColumns(
        {
            "head": concat(lit(TURN_START), _escape_role(col("role")), lit("\n")),
            "body": escape(col("text")),
        }
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_offsets = escaped.withColumns(
        {
            "n_turns": row_number().over(turn_window).cast("long"),
            "stop": F.sum(length("head") + length("body") + len(TURN_END))
            .over(cumulative_window)
            .cast("int"),
            "is_last": lead("role").over(turn_window).isNull(),
        }
    )
    is_reply = col("role") == target_role
    boundary = struct(
        "n_turns",
        "stop",
        when(is_reply, col("stop") - len(TURN_END) - length("body")).alias(
            "loss_start"
        ),
        when(is_reply, length("body")).alias("loss_length"),
    )
    formatted_turn = struct(
        "n_turns", concat("head", "body", lit(TURN_END)).alias("turn")
    )
    return with_offsets.groupBy("conv_id").agg(
        array_join(sort_array(collect_list(formatted_turn))["turn"], "").alias(
            "transcript"
        ),
        F.max("stop").alias("n_chars"),
        sort_array(
            collect_list(when(is_reply | (col("is_last") & keep_unanswered), boundary))
        ).alias("cuts"),
    )
