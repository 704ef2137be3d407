"""Queries that run each corpus operator with production settings, given ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.llm.bpe import encode_documents
from replenish.llm.chat import format_conversations
from replenish.llm.decontamination import contamination_report
from replenish.llm.licenses import scan_licenses
from replenish.llm.near_duplicates import near_duplicate_groups
from replenish.llm.personal_data import find_personal_data, fit_detector
from replenish.llm.quality_grades import fit_grade_model, grade_documents
from replenish.llm.quality_rules import quality_report
from replenish.llm.sharding import assign_shards
from replenish.llm.token_store import read_token_store, write_token_store
from replenish.sources.folders import materialize, new_scratch_path
from replenish.sources.tables import read_table

N_SHARDS = 24
END_OF_DOCUMENT = 1
TOXIC, JUNK, GOOD = range(3)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    encoded_df = encode_documents(_read_documents(spark, data_dir), with_decoded=True)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of the strict matches."""

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    def count_strict_spans(kind: str) -> Column:
        matching_spans = F.filter(strict_spans, lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    strict_spans = F.filter("spans", lambda span: span["certain"])
    return find_personal_data(_read_documents(spark, data_dir), fit_detector()).select(
        "doc_id",
        *map(count_strict_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labels and return each document's expected grade and whether it is kept."""
    docs = _read_documents(spark, data_dir)
    model = fit_grade_model(
        docs, ratings_from_labels(read_table(spark, data_dir, "labels"))
    )
    graded_df = grade_documents(docs, model, min_grade=GOOD)
    return graded_df.select("doc_id", "expected_grade", "tail_probability", "kept")


def token_store_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus to a token store, read it back and summarise each document."""
    path = f"{out_dir or new_scratch_path(spark, 'corpus')}/tokens"
    write_token_store(_read_documents(spark, data_dir), path, END_OF_DOCUMENT)
    stored_df = read_token_store(spark, path)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the rule-based quality filter."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    report_df = quality_report(_read_documents(spark, data_dir))
    return report_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_probability"
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversations that are not a prefix of another, in ChatML with training spans."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document holds a benchmark item, and which one it matches best."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return contamination_report(_read_documents(spark, data_dir), benchmark_df)


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum, with shards balanced by row count."""
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    summary_df = _read_documents(spark, data_dir).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    # Materialize first, since range partitioning reads its input twice.
    return assign_shards(materialize(summary_df, "document-sizes"), N_SHARDS).select(
        *summary_df.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document references or quotes."""
    licenses_df = scan_licenses(_read_documents(spark, data_dir))
    return licenses_df.withColumns(
        {c: F.array_join(c, ",") for c in ("base_labels", "labels")}
    )


ALL_QUERIES = (
    quality_votes,
    quality_grades,
    simhash_groups,
    benchmark_contamination,
    personal_data_spans,
    license_labels,
    chat_transcripts,
    bpe_round_trip,
    token_store_round_trip,
    shuffled_shards,
)


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Map label flags to grades (``TOXIC`` < ``JUNK`` < ``GOOD``), or null if inconclusive."""
    is_toxic = F.col("toxic") == 1
    is_high_quality = F.col("quality") == 1
    grade = (
        F.when(is_toxic, TOXIC)
        .when(~is_high_quality, JUNK)
        .when(is_high_quality & ~is_toxic, GOOD)
    )
    return labels.select("doc_id", grade.alias("grade"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
