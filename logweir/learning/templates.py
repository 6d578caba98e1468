"""Learn log templates and parse each message into a template and its parameters.

A word is a parameter if it contains a digit, or if otherwise identical lines have many distinct
words at its position. Masking one position makes more lines identical, so masking repeats until
convergence. Rare lines are then merged into a matching common template.

A template covers all lines of a message. Filler (stack frames of any depth, a repeated sequence or
a truncation marker) is a single parameter, and the text after it is learned as usual. Trailing
filler adds no placeholder, so a message has the same template with or without it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    countDistinct,
    count_if,
    element_at,
    flatten,
    lit,
    md5,
    min_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from logweir.functions.text import TRUNCATION_MARK, payload_digest, non_empty
from logweir.operators.columns import with_column_no_inline
from logweir.operators.joins import lookup_join, with_group_totals
from logweir.scratch import materialize, materialize_with_metrics

PLACEHOLDER = "<*>"

# A literal placeholder in a message counts as a word, so it becomes a parameter.
_WORD = r"<\*>|[\p{L}\p{N}]++"
_WORD_WITH_DIGIT = r"(?<![\p{L}\p{N}])\p{L}*+\p{N}[\p{L}\p{N}]*+"

_TRUNCATION_SUFFIX = rf"\Q{TRUNCATION_MARK}\E\z"
_MESSAGE_END = rf"\s*+(?:\p{{L}}*+{_TRUNCATION_SUFFIX})?\z"

# An indented "at ..." or "... 3 more", or an indented 'File "...' with the source lines below it.
_STACK_FRAME = r'\r?\n[ \t]++(?:at .*+|\.{3} \d++ more|File ".*+(?:\r?\n {4}.*+)*+)'


def _repeat_pattern(group_name: str) -> str:
    """Build a regex that matches a short substring repeated at least eight times."""
    return rf"(?<{group_name}>[^\n\p{{N}}]{{1,8}}?)\k<{group_name}>(?:(?!{_TRUNCATION_SUFFIX})\k<{group_name}>){{6,}}+"


# A trailing repeated sequence includes the preceding space and may end in a partial repetition.
_FILLER = (
    rf"(?= ?{_repeat_pattern('ahead')}|{_STACK_FRAME})"
    rf"(?:.{{0,8}}?(?:{_STACK_FRAME}|{_repeat_pattern('last')})++{_MESSAGE_END}|(?:{_STACK_FRAME}|{_repeat_pattern('inner')})++)"
    rf"|\r?\n\z|{_TRUNCATION_SUFFIX}"
)


def _with_masked_message(logs: DataFrame) -> DataFrame:
    """Split messages into ``fillers`` and ``pieces``, and mask numbers and filler in ``masked``."""
    split_df = with_column_no_inline(
        logs, "fillers", regexp_extract_all("message", lit(_FILLER), 0)
    )
    unsplit = when(size("fillers") == 0, array("message"))
    split_df = with_column_no_inline(
        split_df, "pieces", unsplit.otherwise(split("message", _FILLER))
    )
    ends_in_filler = (element_at("pieces", -1) == "").cast("int")
    joined = array_join(
        F.slice("pieces", 1, size("pieces") - ends_in_filler), PLACEHOLDER
    )
    masked = regexp_replace(joined, _WORD_WITH_DIGIT, PLACEHOLDER)
    return with_column_no_inline(split_df, "masked", masked)


def _extract_words(text: Column | str) -> Column:
    return regexp_extract_all(text, lit(_WORD), 0)


def _extract_separators(text: str) -> Column:
    """Return the separators before, between and after the words."""
    return split(text, _WORD)


def learn_templates(logs: DataFrame, min_variants: int = 5) -> DataFrame:
    """Map each distinct ``masked`` message to a ``template``.

    A position becomes a parameter once it has ``min_variants`` distinct words. A line is merged
    into a more general template that has at least ``min_variants`` distinct lines, or at least
    ``min_variants`` times the line's row count.
    """
    grouped = _with_masked_message(logs.select("message").dropna()).groupBy(
        col("masked").alias("line")
    )
    lines = _mask_variable_words(grouped.agg(count("*").alias("rows")), min_variants)
    template_parts = zip_with(
        _extract_separators("line"), "words", lambda sep, word: concat_ws("", sep, word)
    )
    return _match_common_templates(lines, min_variants).select(
        col("line").alias("masked"), array_join(template_parts, "").alias("template")
    )


def _mask_variable_words(lines: DataFrame, min_variants: int) -> DataFrame:
    """Add each line's ``words``, replacing variable words with a placeholder.

    A word repeated within a line counts as one parameter, so masking operates on the line's
    distinct words. ``layout`` records their original positions.
    """
    layout = transform(
        _extract_words("line"), lambda word: array_position("words", word).cast("int")
    )
    lines = materialize(
        with_column_no_inline(lines, "words", array_distinct(_extract_words("line")))
        .withColumn("layout", layout)
        .withColumn("frame", xxhash64(_extract_separators("line"), "layout"))
    )
    while True:
        lines, metrics = materialize_with_metrics(
            _mask_variable_words_once(lines, min_variants), lines=count_if("changed")
        )
        if not metrics["lines"]:
            break
    restored_words = transform("layout", lambda index: element_at("words", index))
    return lines.select("line", "rows", restored_words.alias("words"))


def _mask_variable_words_once(lines: DataFrame, min_variants: int) -> DataFrame:
    """Mask each position whose context (the rest of the line) occurs with many distinct words.

    Each line keeps at least one unmasked word. The line hash is the XOR of its word hashes, so each
    context hash takes constant time regardless of line length.
    """
    word_hashes = transform("words", lambda word, pos: xxhash64(pos, word))
    word_positions = (
        with_column_no_inline(lines, "line_hash", aggregate(word_hashes, "frame", _xor))
        .select(
            payload_digest("line").alias("line_id"), "line_hash", posexplode("words")
        )
        .filter(col("col") != PLACEHOLDER)
        .withColumn("context", _xor(col("line_hash"), xxhash64("pos", "col")))
    )
    variable_contexts = (
        word_positions.groupBy("context")
        .agg(countDistinct("col").alias("variants"))
        .filter(col("variants") >= min_variants)
    )
    positions_to_mask = (
        lookup_join(word_positions, variable_contexts, ["context"], "left_semi")
        .groupBy("line_id")
        .agg(collect_set("pos").alias("places"))
    )

    def mask_word(word: Column, pos: Column) -> Column:
        return when(array_contains("places", pos), PLACEHOLDER).otherwise(word)

    changed = col("places").isNotNull() & (size("places") < _count_fixed_words("words"))
    return (
        lines.join(positions_to_mask, payload_digest("line") == col("line_id"), "left")
        .withColumn("changed", changed)
        .withColumn(
            "words",
            when(changed, transform("words", mask_word)).otherwise(col("words")),
        )
        .drop("line_id", "places")
    )


def _match_common_templates(lines: DataFrame, min_variants: int) -> DataFrame:
    """Replace each line's ``words`` with those of the most general matching common template.

    Templates are indexed by their rarest word to limit the number of comparisons per line.
    """
    lines = lines.withColumn("frame", xxhash64(_extract_separators("line")))
    join_keys = ["frame", "pos", "col"]

    def explode_fixed_words(df: DataFrame) -> DataFrame:
        return df.select("*", posexplode("words")).filter(col("col") != PLACEHOLDER)

    # A line can be merged into a template only if its row count is at most max_line_rows.
    has_many_lines = count("*") >= min_variants
    max_line_rows = when(has_many_lines, float("inf")).otherwise(
        F.sum("rows") / min_variants
    )
    common_templates = (
        lines.groupBy("frame", "words")
        .agg(max_line_rows.alias("takes"))
        .filter(col("takes") >= 1)
    )
    template_index = (
        with_group_totals(
            explode_fixed_words(common_templates), join_keys, sharing=count("*")
        )
        .groupBy("frame", "takes", col("words").alias("general"))
        .agg(F.min(struct("sharing", "pos", "col")).alias("rarest"))
        .select("frame", "takes", "general", "rarest.pos", "rarest.col")
    )
    word_matches = zip_with(
        "general",
        "words",
        lambda expected, actual: (expected == PLACEHOLDER) | (expected == actual),
    )
    is_match = (col("rows") <= col("takes")) & ~array_contains(word_matches, False)
    matches = lookup_join(explode_fixed_words(lines), template_index, join_keys).filter(
        is_match
    )
    return (
        matches.select("line", col("general").alias("words"))
        .union(lines.select("line", "words"))
        .groupBy("line")
        .agg(
            min_by("words", struct(_count_fixed_words("words"), "words")).alias("words")
        )
    )


def _count_fixed_words(words_col: str) -> Column:
    return size(array_remove(words_col, PLACEHOLDER))


def _xor(left: Column, right: Column) -> Column:
    return left.bitwiseXOR(right)


def template_id() -> Column:
    """Return a short ID for ``template`` that is stable across runs."""
    return substring(md5("template"), 1, 16)


def assign_templates(logs: DataFrame, templates: DataFrame) -> DataFrame:
    """Add each row's ``template``, ``template_id`` and the ``parameters`` for its placeholders.

    A message with trailing filler has one more parameter than its template has placeholders. A
    message without a learned template falls back to its own text, with numbers and filler masked.
    """

    def extract_parameter(template_word: Column, word: Column) -> Column:
        return when(template_word.isNull() | (template_word == PLACEHOLDER), word)

    words = zip_with(
        "pieces",
        "fillers",
        lambda text, filler: array_append(_extract_words(text), filler),
    )
    parameters = zip_with(_extract_words("template"), flatten(words), extract_parameter)
    return (
        lookup_join(_with_masked_message(logs), templates, ["masked"], "left")
        .withColumn("template", coalesce("template", "masked"))
        .withColumn("template_id", template_id())
        .withColumn("parameters", array_compact(parameters))
        .select(*logs.columns, "template_id", "template", "parameters")
    )
