"""Convert raw documents to token IDs: language filtering, deduplication, decontamination, PII masking, tokenization.

Each stage consumes the output of the previous stage, and all but the last preserve the input schema, including extra
columns. Texts are never truncated, and an empty input produces an empty output at every stage.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirlake.llm.bpe import MULTILINGUAL_RANKS, read_ranks, round_trip_documents
from weirlake.llm.chunks import resolve_tokenizer_path
from weirlake.llm.decontamination import decontaminate
from weirlake.llm.language import filter_by_language_score, train_language_model
from weirlake.llm.pii import pseudonymize_documents, get_pseudonymization_key
from weirlake.llm.simhash import drop_near_duplicates
from weirlake.session import build_session
from weirlake.sources.exports import exported_table
from weirlake.storage.scratch import materialize_as_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train on the labelled rows, then drop texts that are null, have no letters or match no known language."""
    return filter_by_language_score(docs, train_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near and exact duplicates, keeping a single row with the smallest ID per cluster (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing a benchmark item. Keep all others, including duplicates and null or empty texts."""
    return decontaminate(docs, exported_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII, preserving all rows and null texts. Text length is unchanged, so `n_chars` remains valid."""
    return pseudonymize_documents(docs, get_pseudonymization_key(spark))


def encode_as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return doc_id, ids, n_tokens and the SHA-256 of the decoded text for each row. Null texts yield no tokens."""
    ranks = read_ranks(resolve_tokenizer_path(MULTILINGUAL_RANKS))
    return round_trip_documents(docs, ranks).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", replace_personal_data),
    ("byte_level_bpe", encode_as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing intermediate results as Parquet in shared storage."""
    docs = exported_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES[:-1]:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return PIPELINE_STAGES[-1][1](spark, docs, sf_dir)


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)
