"""Format chosen/rejected conversation pairs for preference training.

The common prefix of the two conversations is rendered once as the prompt. The remaining turns of each side are rendered
as its completion, with a loss mask over the characters to train on: the assistant's text and its end-of-turn token.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    contains,
    count_if,
    exists,
    floor,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.operators.lookup import join_dimensions
from tillhouse.operators.ranking import with_global_row_number
from tillhouse.storage.scratch import materialize

SIDES = ("chosen", "rejected")

# Conversations are collected in parts of this many turns, so that a very long one is spread across rows and tasks.
TURNS_PER_PART = 1024

# Boolean columns that determine a pair's status. Each is true for the pair if it is true for any of its parts.
_VALIDATION_COLUMNS = ("differs", "chosen_answers", "rejected_answers", "forged")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``start``, role, ``after_role``, text, ``end`` and ``separator``."""

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def format_preferences(
    chosen_df: DataFrame,
    rejected_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Match two tables of turns (``conv_id``, ``turn``, ``role``, ``text``) on ``conv_id`` and format each pair.

    The result has ``conv_id``, ``part``, ``prompt_turns``, ``prompt``, and each side's completion (``chosen``,
    ``rejected``) and loss mask (``chosen_mask``, ``rejected_mask``). A mask is an array of code point spans from
    ``start`` (inclusive) to ``end`` (exclusive). The prompt followed by a completion is that side's full conversation.

    Turn numbers are only used for ordering; they may have gaps and differ between the sides. A pair has one row,
    part 0, unless a side has more than ``turns_per_part`` turns, in which case each column continues in later parts.
    ``status`` is the same in all parts: "ok" for a pair that is valid for training, otherwise the first that applies:

    - "no_difference": both completions are empty.
    - "no_answer": a completion has no assistant turn, for example when the conversation is missing from one side.
    - "forged_marker": a role or text contains the template's ``start`` or ``end`` token and could spoof another turn.

    Duplicate rows are removed. Distinct turns with the same number are all kept, ordered by role and text hash, and
    turns with a null number sort first. A null text is treated as empty and a null role as ``missing_role``. Rows with
    a null ``conv_id`` are dropped, as are all other columns.
    """
    labeled_chosen_df, labeled_rejected_df = (
        turns_df.select("conv_id", "turn", "role", "text", lit(side).alias("side"))
        for side, turns_df in zip(SIDES, (chosen_df, rejected_df))
    )
    return format_labeled_turns(
        labeled_chosen_df.union(labeled_rejected_df), template, turns_per_part
    )


def format_labeled_turns(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format pairs like :func:`format_preferences`, from a single table with a ``side`` column.

    Rows whose ``side`` is neither "chosen" nor "rejected" are dropped. The texts of a single-part pair are shuffled
    once and never materialized.
    """
    text = coalesce("text", lit(""))
    turn_struct = struct(
        col("turn").alias("number"),
        coalesce("role", lit(template.missing_role)).alias("role"),
        xxhash64(text).alias("digest"),
        text.alias("text"),
    )
    turns_df = turns_df.where(col("conv_id").isNotNull() & col("side").isin(*SIDES))
    turns_df = turns_df.select("conv_id", "side", turn_struct.alias("turn"))

    is_long = (
        greatest(*(count_if(col("side") == side) for side in SIDES)) > turns_per_part
    )
    long_pairs_df = materialize(
        turns_df.groupBy("conv_id").agg(is_long.alias("is_long")).where("is_long")
    )
    short_df = join_dimensions(
        turns_df, {"conv_id": long_pairs_df}, spread_by="turn", how="left"
    ).where("is_long IS NULL")
    long_df = join_dimensions(
        turns_df, {"conv_id": long_pairs_df.drop("is_long")}, spread_by="turn"
    )

    single_part_df = _format_parts(
        _collect_turns_by_part(short_df.withColumn("part", lit(0).cast("long"))),
        template,
    )
    formatted_df = single_part_df.unionByName(
        _format_multipart_pairs(_assign_parts(long_df, turns_per_part), template)
    )
    status = (
        when(~col("differs"), "no_difference")
        .when(~(col("chosen_answers") & col("rejected_answers")), "no_answer")
        .when(col("forged"), "forged_marker")
        .otherwise("ok")
    )
    return formatted_df.withColumn("status", status).drop(*_VALIDATION_COLUMNS)


def _assign_parts(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Deduplicate turns and assign each a ``part``.

    Turns are numbered with a range-partitioned sort, so no task has to process an entire conversation.
    """
    sort_cols = [
        col(name)
        for name in ("conv_id", "side", "turn.number", "turn.role", "turn.digest")
    ]
    ranked_df = with_global_row_number(turns_df.distinct(), sort_cols)
    offsets_df = (
        ranked_df.groupBy("conv_id").pivot("side", list(SIDES)).agg(F.min("position"))
    )
    offset = when(col("side") == "chosen", col("chosen")).otherwise(col("rejected"))
    part = floor((col("position") - offset) / turns_per_part).alias("part")
    return join_dimensions(
        ranked_df, {"conv_id": offsets_df}, spread_by="position"
    ).select(*turns_df.columns, part)


def _collect_turns_by_part(turns_df: DataFrame) -> DataFrame:
    """Collect each side's sorted turns per part, with the common prefix length (``shared``) and a ``differs`` flag."""
    sorted_turns = (
        sort_array(collect_set(when(col("side") == side, col("turn")))).alias(side)
        for side in SIDES
    )
    turn_matches = zip_with(
        *SIDES,
        lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]),
    )
    prefix_length = array_position(array_append(turn_matches, False), False) - 1
    comparison_cols = {
        "shared": prefix_length.cast("int"),
        "differs": array_contains(turn_matches, False),
    }
    return (
        turns_df.groupBy("conv_id", "part")
        .agg(*sorted_turns)
        .withColumns(comparison_cols)
    )


def _format_multipart_pairs(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Format pairs that span multiple parts. The prompt ends at the first divergence, even if later turns match."""
    parts_df = materialize(_collect_turns_by_part(turns_df))
    divergence_df = (
        parts_df.where("differs").groupBy("conv_id").agg(F.min("part").alias("fork"))
    )
    parts_df = join_dimensions(
        parts_df, {"conv_id": divergence_df}, spread_by="part", how="left"
    )
    prefix_length = when(col("part") > col("fork"), 0).otherwise(col("shared"))
    formatted_df = materialize(
        _format_parts(parts_df.withColumn("shared", prefix_length), template)
    )
    pair_flags_df = formatted_df.groupBy("conv_id").agg(
        *(bool_or(name).alias(name) for name in _VALIDATION_COLUMNS)
    )
    return join_dimensions(
        formatted_df.drop(*_VALIDATION_COLUMNS),
        {"conv_id": pair_flags_df},
        spread_by="part",
    )


def _format_parts(parts_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Build each part's prompt, completions, loss masks and :data:`_VALIDATION_COLUMNS`."""
    completions = {side: F.slice(side, col("shared") + 1, size(side)) for side in SIDES}
    return parts_df.select(
        "conv_id",
        "part",
        col("shared").cast("long").alias("prompt_turns"),
        _render_turns(F.slice("chosen", 1, col("shared")), template).alias("prompt"),
        *(_render_turns(completions[side], template).alias(side) for side in SIDES),
        *(_mask(completions[side], template).alias(f"{side}_mask") for side in SIDES),
        "differs",
        *(
            array_contains(completions[side]["role"], template.trained_role).alias(
                f"{side}_answers"
            )
            for side in SIDES
        ),
        exists(
            concat(*SIDES), lambda turn: _contains_special_token(turn, template)
        ).alias("forged"),
    )


def _render_turn_header(turn: Column, template: ChatTemplate) -> Column:
    return concat(lit(template.start), turn["role"], lit(template.after_role))


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    suffix = lit(template.end + template.separator)
    return array_join(
        transform(
            turns,
            lambda turn: concat(
                _render_turn_header(turn, template), turn["text"], suffix
            ),
        ),
        "",
    )


def _mask(turns: Column, template: ChatTemplate) -> Column:
    """Return the spans of the trained role's texts, including their end tokens, within the rendered turns."""

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["written"] + length(_render_turn_header(turn, template))
        end = start + length(turn["text"]) + len(template.end)
        appended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["role"] == template.trained_role, appended_spans).otherwise(
            acc["spans"]
        )
        return struct(
            (end + len(template.separator)).alias("written"), spans.alias("spans")
        )

    empty_spans = (
        array().cast("array<struct<start: bigint, end: bigint>>").alias("spans")
    )
    return aggregate(
        turns,
        struct(lit(0).cast("long").alias("written"), empty_spans),
        accumulate_spans,
    )["spans"]


def _contains_special_token(turn: Column, template: ChatTemplate) -> Column:
    special_tokens = lit(
        [token for token in (template.start, template.end) if token.strip()]
    ).cast("array<string>")
    return exists(
        special_tokens,
        lambda token: contains(turn["role"], token) | contains(turn["text"], token),
    )
