"""Convert raw documents to clean training tokens in five stages.

    python corpus_pipeline.py --tables corpus/ --out prepared/

Each stage's output is written to Parquet and read back by the next, so losing an executor only
recomputes part of one stage. All stages but the last preserve their input columns. The first stage
drops null and empty texts, and the second drops duplicate rows. Every stage still handles these,
as well as long texts, null ids, extra columns and empty input, as documented by its operator.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.llm.bpe import encode_documents
from replenish.llm.columns import unique_column_name
from replenish.llm.decontamination import drop_contaminated
from replenish.llm.near_duplicates import drop_near_duplicates
from replenish.llm.personal_data import fit_detector, redact_personal_data
from replenish.llm.quality_rules import filter_by_quality
from replenish.sources.folders import temporary_tables, new_scratch_path
from replenish.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rule vote, including null and empty texts. Keep duplicates."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain an item from the ``benchmark`` table. Keep null and empty texts."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` where the text changed.

    No rows are dropped, and null texts remain null.
    """
    original_col = unique_column_name(docs, "original")
    redacted = redact_personal_data(
        docs.withColumn(original_col, F.col("text")), fit_detector()
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.col("text") != F.col(original_col), length).otherwise(
            F.col("n_chars")
        )
        redacted = redacted.withColumn("n_chars", n_chars)
    return redacted.drop(original_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and the decoded text. Null texts produce no token ids."""
    return encode_documents(docs, with_decoded=True)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("bpe_encoding", tokenize),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Take ``<sf_dir>/documents.parquet`` through all stages, and return the last one's result.

    The stages' tables go into ``out_dir``, which must not hold them yet, or else into a new folder
    under ``spark.checkpoint.dir``.
    """
    out_dir = out_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{out_dir}/{name}.parquet"
        with temporary_tables():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables", required=True, help="folder with documents and benchmark"
    )
    parser.add_argument(
        "--out", required=True, help="new folder for each stage's table"
    )
    args = parser.parse_args()
    builder = SparkSession.builder.appName("corpus pipeline").config(
        "spark.ui.enabled", "false"
    )
    tokens = run_pipeline(builder.getOrCreate(), args.tables, args.out)
    tokens.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
