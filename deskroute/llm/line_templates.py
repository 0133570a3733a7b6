"""Remove boilerplate lines by template mining, using only built-in DataFrame functions.

Lines are grouped into a fixed-depth parse tree: first by token count, then by their leading tokens.
Tokens containing a digit are always variable. Within a leaf, a token is also variable if its document frequency at
that position is far lower than that of the rest of the line. Unlike in an incrementally built tree, the counts do not
depend on input order. Exact duplicate texts count as one document, so duplicates alone never create boilerplate.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    least,
    lit,
    map_from_arrays,
    map_from_entries,
    map_values,
    map_zip_with,
    posexplode,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    try_element_at,
    when,
    xxhash64,
)

from deskroute.llm.corpus import (
    broadcast_if_small,
    broadcast_or_salted_join,
    bind_once,
    document_join_condition,
    text_key,
    select_texts,
    split_words,
)
from deskroute.sources.storage import materialize

WILDCARD = "<*>"

_LINE_KEY_COLUMNS = ("doc_id", "text_key", "line_number")
# A leaf with more tokens than this is skewed ("crowded"): its tokens are counted across the cluster, not in one task.
_LEAF_TOKENS = 1_000_000


@dataclass(frozen=True)
class TemplateTreeSettings:
    """Settings for grouping lines and classifying a group as boilerplate.

    ``leading_tokens`` determine the leaf. ``constant_percent`` of a line's tokens must be common in its leaf for the
    line to match a template. A template is recurring if at least ``least_documents`` distinct texts match it.
    Lines longer than ``long_line_tokens`` do not match by chance, so they only need ``least_documents_if_long``.
    With ``keep_first``, the text with the smallest id keeps such lines, preserving one copy of a widely quoted passage.
    """

    leading_tokens: int = 2
    constant_percent: int = 70
    least_documents: int = 5
    keep_first: bool = False
    long_line_tokens: int = 50
    least_documents_if_long: int = 2

    def least_texts(self, n_tokens: Column) -> Column:
        """Return the minimum number of distinct texts for a line of ``n_tokens`` tokens to count as recurring."""
        long_line_threshold = min(self.least_documents, self.least_documents_if_long)
        return when(n_tokens > self.long_line_tokens, long_line_threshold).otherwise(
            self.least_documents
        )


def _mask_numeric_tokens(tokens: Column) -> Column:
    return transform(
        tokens, lambda token: when(token.rlike("[0-9]"), WILDCARD).otherwise(token)
    )


def _filter_by_document_frequency(
    lines: DataFrame, key: str, settings: TemplateTreeSettings, *extra_aggs: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the lines whose key meets the minimum document frequency, along with those keys.

    Both include ``n_documents`` and ``extra_aggs``. Lines sharing a key have one ``size``, which sets the minimum.
    """
    min_documents = settings.least_texts(col("size"))
    count_aggs = count("*").alias("n_lines"), count_distinct("text_key").alias(
        "n_documents"
    )
    key_counts = materialize(
        lines.groupBy(key, "size")
        .agg(*count_aggs, *extra_aggs)
        .filter(col("n_lines") >= min_documents)
    )
    frequent_keys = key_counts.filter(col("n_documents") >= min_documents).drop(
        "n_lines", "size"
    )
    return (
        broadcast_or_salted_join(
            lines,
            frequent_keys,
            key,
            _LINE_KEY_COLUMNS,
            counts=key_counts.select(key, "n_lines"),
        ),
        frequent_keys,
    )


def _get_candidate_lines(docs: DataFrame, settings: TemplateTreeSettings) -> DataFrame:
    """Return the lines that could match a recurring template, with their masked tokens joined into ``shape``."""
    lines = select_texts(docs, text_key(docs)).select(
        "doc_id",
        "text_key",
        posexplode(split("text", "\n")).alias("line_number", "line"),
    )
    lines = lines.withColumn("tokens", split_words(col("line"))).withColumn(
        "size", size("tokens")
    )
    leaf = xxhash64(
        "size", _mask_numeric_tokens(F.slice("tokens", 1, settings.leading_tokens))
    )
    is_skewed = (F.sum("size") > _LEAF_TOKENS).alias("crowded")
    frequent_lines, _ = _filter_by_document_frequency(
        lines.withColumn("leaf", leaf), "leaf", settings, is_skewed
    )
    candidates = frequent_lines.select(
        *_LINE_KEY_COLUMNS,
        "leaf",
        "crowded",
        "size",
        array_join(_mask_numeric_tokens(col("tokens")), " ").alias("shape"),
    )
    has_constant = trim(replace("shape", lit(WILDCARD))) != ""
    return (
        materialize(candidates)
        .filter(has_constant)
        .withColumn("shape_id", xxhash64("shape"))
    )


def _aggregate_shapes(lines: DataFrame) -> DataFrame:
    return lines.groupBy("leaf", "shape_id", "size", "shape").agg(
        count_distinct("text_key").alias("texts")
    )


def _explode_token_positions(shapes: DataFrame) -> DataFrame:
    """Explode each shape into one row per token. Rows with the same leaf, position and token share a ``slot``."""
    tokens = posexplode(split("shape", " ")).alias("place", "token")
    positions = shapes.select("leaf", "shape_id", "texts", "size", tokens)
    return positions.withColumn("slot", xxhash64("leaf", "place", "token"))


def _find_common_tokens(lines: DataFrame, settings: TemplateTreeSettings) -> DataFrame:
    """For each ``shape_id``, return the tokens that are ``common`` at their position in its leaf, with their support.

    Each non-skewed leaf is processed in one task, so its lines are shuffled once and its individual tokens never are.
    """
    is_common = col("support") >= settings.least_texts(col("size"))
    common_agg = collect_list(struct("support", "place", "token")).alias("common")

    unskewed_tokens = _explode_token_positions(
        _aggregate_shapes(lines.filter(~col("crowded")).repartition("leaf"))
    )
    unskewed_tokens = unskewed_tokens.withColumn(
        "support", F.sum("texts").over(Window.partitionBy("slot", "leaf"))
    )
    unskewed_result = (
        unskewed_tokens.filter(is_common)
        .groupBy("shape_id", "size", "leaf")
        .agg(common_agg)
        .drop("leaf")
    )
    if lines.filter("crowded").isEmpty():
        return unskewed_result

    skewed_tokens = _explode_token_positions(
        materialize(_aggregate_shapes(lines.filter("crowded")))
    )
    slot_support = skewed_tokens.groupBy("slot", "size").agg(
        F.sum("texts").alias("support")
    )
    common_slots = materialize(slot_support.filter(is_common).drop("size"))
    skewed_tokens = broadcast_or_salted_join(
        skewed_tokens, common_slots, "slot", ["shape_id"], counts=common_slots
    )
    return unskewed_result.unionByName(
        skewed_tokens.groupBy("shape_id", "size").agg(common_agg)
    )


def _derive_templates(lines: DataFrame, settings: TemplateTreeSettings) -> DataFrame:
    """Return the ``template`` of every ``shape_id`` with enough common tokens to form one."""
    common_tokens = _find_common_tokens(lines, settings)

    def is_constant(support: Column, baseline: Column) -> Column:
        # With few texts, even a majority token is variable; otherwise the outlier text would not share the template.
        return (2 * support > baseline) & (
            support >= least(baseline, lit(settings.least_documents))
        )

    min_constants = ceil(col("size") * settings.constant_percent / 100).cast("int")
    # The support reached by constant_percent of the tokens. A token with half of it or less is variable.
    baseline_support = try_element_at(
        sort_array("common.support", asc=False), min_constants
    )
    constants = bind_once(
        baseline_support,
        lambda baseline: F.filter(
            "common", lambda token: is_constant(token["support"], baseline)
        ),
    )
    by_position = map_from_entries(
        transform(constants, lambda token: struct(token["place"], token["token"]))
    )
    wildcards = map_from_arrays(
        sequence(lit(0), col("size") - 1), array_repeat(lit(WILDCARD), "size")
    )
    template_tokens = map_values(
        map_zip_with(
            wildcards, by_position, lambda _, wildcard, token: coalesce(token, wildcard)
        )
    )
    return common_tokens.filter(size("common") >= min_constants).select(
        "shape_id", array_join(template_tokens, " ").alias("template")
    )


def _mine_templates(
    docs: DataFrame, settings: TemplateTreeSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the lines to drop and the recurring templates."""
    lines = _get_candidate_lines(docs, settings)
    templates = materialize(
        _derive_templates(lines, settings).withColumn(
            "template_id", xxhash64("template")
        )
    )
    lines = broadcast_or_salted_join(
        lines,
        templates.select("shape_id", "template_id"),
        "shape_id",
        _LINE_KEY_COLUMNS,
    )
    lines = materialize(lines.select(*_LINE_KEY_COLUMNS, "size", "template_id"))
    first_text = F.min(struct("doc_id", "text_key"))["text_key"].alias("first_text")
    lines, recurring_ids = _filter_by_document_frequency(
        lines, "template_id", settings, first_text
    )
    recurring_templates = (
        templates.select("template_id", "template")
        .distinct()
        .join(recurring_ids.drop("first_text"), "template_id")
    )
    return (
        lines.filter("text_key <> first_text") if settings.keep_first else lines
    ), recurring_templates


def find_recurring_templates(
    docs: DataFrame, settings: TemplateTreeSettings = TemplateTreeSettings()
) -> DataFrame:
    """Return the templates ``drop_template_lines`` would remove: ``template_id``, ``template`` and ``n_documents``."""
    return _mine_templates(docs, settings)[1]


def _prepare_line_removal(
    docs: DataFrame, settings: TemplateTreeSettings
) -> tuple[DataFrame, Column, Column]:
    """Return the documents joined with their boilerplate, plus columns for the cleaned text and dropped line numbers."""
    lines_by_doc = _mine_templates(docs, settings)[0].groupBy("doc_id", "text_key")
    lines_to_drop = materialize(
        lines_by_doc.agg(sort_array(collect_set("line_number")).alias("dropped"))
    )
    lines_to_drop = broadcast_if_small(
        lines_to_drop, lines_to_drop.agg(F.sum(size("dropped"))).first()[0] or 0
    )
    dropped = lines_to_drop["dropped"]

    def rebuild_text(all_lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(all_lines) - 1), dropped)
        return array_join(
            transform(line_numbers, lambda line_number: all_lines[line_number]), "\n"
        )

    text = when(dropped.isNull(), docs["text"]).otherwise(
        bind_once(split(docs["text"], "\n"), rebuild_text)
    )
    return (
        docs.join(lines_to_drop, document_join_condition(docs, lines_to_drop), "left"),
        text,
        coalesce(dropped, array()),
    )


def drop_template_lines(
    docs: DataFrame, settings: TemplateTreeSettings = TemplateTreeSettings()
) -> DataFrame:
    """Remove lines that match a recurring template from ``text``, preserving all columns.

    A row is dropped only if this removes all of its words. Blank lines and lines with only variable tokens are kept.
    Null and empty texts are unchanged, and long texts are not truncated. Identical texts get the same result regardless
    of id. With ``keep_first``, null ids sort first and the text hash breaks ties. Empty input gives an empty result.
    Other columns pass through regardless of their names.
    """
    joined, text, dropped = _prepare_line_removal(docs, settings)
    joined = joined.filter((size(dropped) == 0) | text.rlike(r"\S"))
    return joined.select(
        *(
            text.alias(name) if name == "text" else docs[f"`{name}`"]
            for name in docs.columns
        )
    )


def report_template_lines(
    docs: DataFrame, settings: TemplateTreeSettings = TemplateTreeSettings()
) -> DataFrame:
    """Report the effect of ``drop_template_lines`` on every row, including rows left with no words.

    Returns ``doc_id``, the remaining ``text``, ``n_dropped`` and ``dropped_lines`` (zero-based line numbers).
    """
    joined, text, dropped = _prepare_line_removal(docs, settings)
    n_dropped = size(dropped).cast("long").alias("n_dropped")
    return joined.select(
        docs["doc_id"], text.alias("text"), n_dropped, dropped.alias("dropped_lines")
    )
