"""Queries that apply each corpus operator to the full input tables, given a Spark session and an input directory."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    concat,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from deskroute.llm.corpus import is_held_out, read_corpus_table
from deskroute.llm.decontamination import flag_contaminated
from deskroute.llm.language_model import fit_language_model, score_documents
from deskroute.llm.line_templates import report_template_lines
from deskroute.llm.near_duplicates import group_near_duplicates
from deskroute.llm.packing import chunk_documents, pack_chunks, compute_shard_count
from deskroute.llm.quality_rules import fit_quality_rules, apply_quality_rules
from deskroute.llm.secret_ownership import scan_secrets
from deskroute.llm.token_files import read_token_files, write_token_files
from deskroute.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from deskroute.llm.toxicity import Lexicon, fit_lexicon, score_toxicity
from deskroute.llm.warc_archive import describe_pages, read_archive, write_archive
from deskroute.llm.warc_records import build_page_records
from deskroute.sources.storage import new_scratch_folder

_HELD_OUT_FOLD = 2
_LANGUAGE_MODEL_FOLDS = 7
_TOXICITY_FOLDS = 4

# Finding kinds that are reported regardless of ownership, in tie-break order for spans with the same start offset.
_BASE_SECRET_KINDS = ("assign", "access", "hex")


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_corpus_table(spark, sf_dir, "documents")


def fit_toxicity_lexicon(docs: DataFrame, sf_dir: str) -> Lexicon:
    """Fit the toxicity lexicon on the labels in ``sf_dir``, holding out a quarter of them for evaluation."""
    labels = read_corpus_table(docs.sparkSession, sf_dir, "labels")
    return fit_lexicon(
        docs, labels.filter(~is_held_out(_TOXICITY_FOLDS, _HELD_OUT_FOLD))
    )


def load_packing_encoder() -> TextEncoder:
    """Return the encoder (tokenizer and end token id) used for training sequences."""
    return TextEncoder(resolve_tokenizer_path("word_bpe_49k.json"), end_id=1)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a log-bilinear model trained on six sevenths of the corpus."""
    docs = _read_documents(spark, sf_dir)
    held_out = is_held_out(_LANGUAGE_MODEL_FOLDS, _HELD_OUT_FOLD)
    model = fit_language_model(docs.filter(~held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a weighted lexicon learned from three quarters of the labels."""
    docs = _read_documents(spark, sf_dir)
    held_out = is_held_out(_TOXICITY_FOLDS, _HELD_OUT_FOLD)
    scored = score_toxicity(docs, fit_toxicity_lexicon(docs, sf_dir))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def template_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines from every document and report which lines were removed."""
    return report_template_lines(_read_documents(spark, sf_dir))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages as WARC records to a content-addressed archive, then read them back and summarise them."""
    archive_dir = new_scratch_folder(spark)
    write_archive(
        build_page_records(
            read_corpus_table(spark, sf_dir, "pages"), datetime.now(UTC)
        ),
        archive_dir,
    )
    return describe_pages(read_archive(spark, archive_dir))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each chunk's sequence and offset after best-fit packing, with a checksum in place of its token ids."""
    docs = _read_documents(spark, sf_dir)
    chunks = chunk_documents(docs, load_packing_encoder())
    checksummed = chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_chunks(checksummed, compute_shard_count(docs))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate every document against the base quality checks and a decision list learned from the labels."""
    docs = _read_documents(spark, sf_dir)
    results = apply_quality_rules(
        docs, fit_quality_rules(docs, read_corpus_table(spark, sf_dir, "labels"))
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def _build_spans(
    findings: Column,
    kind: str,
    rank: int,
    start_field: str = "start",
    end_field: str = "end",
) -> Column:
    def to_span(finding: Column) -> Column:
        text = concat_ws(":", lit(kind), finding[start_field], finding[end_field])
        return struct(
            finding[start_field].alias("start"),
            lit(rank).alias("rank"),
            text.alias("text"),
        )

    return transform(findings, to_span)


def _format_spans(*spans: Column) -> Column:
    return array_join(array_distinct(sort_array(concat(*spans))["text"]), ",")


def _filter_findings(field: str, value: str) -> Column:
    return F.filter("findings", lambda finding: finding[field] == value)


def _count_values_with_verdict(verdict: str) -> Column:
    return size(
        array_distinct(_filter_findings("verdict", verdict)["value_start"])
    ).cast("long")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List every document's secret pattern matches, plus ``live`` spans for values classified as real by ownership.

    Each source is treated as an owner and each of its documents as a repository.
    """
    scanned = scan_secrets(
        _read_documents(spark, sf_dir), owner="source", repository="doc_id"
    )
    base_spans = [
        _build_spans(_filter_findings("kind", kind), kind, rank)
        for rank, kind in enumerate(_BASE_SECRET_KINDS)
    ]
    live_spans = _build_spans(
        _filter_findings("verdict", "live"),
        "live",
        len(base_spans),
        "value_start",
        "value_end",
    )
    return scanned.select(
        "doc_id",
        *(
            size(_filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in _BASE_SECRET_KINDS
        ),
        sha2(_format_spans(*base_spans), 256).alias("base_sha256"),
        _format_spans(*base_spans, live_spans).alias("spans"),
        *(
            _count_values_with_verdict(verdict).alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate group and flag the one to keep."""
    return group_near_duplicates(_read_documents(spark, sf_dir))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report the matching benchmark items."""
    return flag_contaminated(
        _read_documents(spark, sf_dir), read_corpus_table(spark, sf_dir, "benchmark")
    )


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as seekable token files, then read them back and return each document's offset and checksum."""
    output_dir = new_scratch_folder(spark)
    encoder = TextEncoder(resolve_tokenizer_path("byte_bpe_50k.json"), end_id=2)
    write_token_files(_read_documents(spark, sf_dir), output_dir, encoder)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
