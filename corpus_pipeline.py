"""From raw documents to training tokens: drop what is toxic, duplicated or contaminated, mask personal data, encode.

A stage takes the session, the documents that the stage before it kept and the corpus folder, which holds the labels and
the benchmark. All but the last return the columns that they were given. Null and empty texts pass every filter and have
no tokens; of repeated rows, one stays; an empty table gives an empty result.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passnet.llm import bpe, pii
from passnet.llm.decontamination import drop_contaminated
from passnet.llm.jaccard import drop_near_duplicates
from passnet.llm.queries import BPE_RANKS_FILE, read_table
from passnet.llm.staging import materialize_with_metrics
from passnet.llm.toxicity import drop_toxic, train_toxicity
from passnet.llm.vocabulary import vocabulary_path
from passnet.operators.frames import repartition_small_scan
from passnet.scratch import IterationStateStore, scratch_scope
from passnet.session import build_session


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled corpus and drop the documents it flags."""
    model = train_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(repartition_small_scan(docs), model)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def with_personal_data_masked(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data in ``text`` by marks, and correct ``n_chars``. Rows without any stay as they are."""
    wrapped_df = repartition_small_scan(docs).select(F.struct("*").alias("row"), "text")
    redacted_df = pii.redact_pii(wrapped_df, pii.train_tagger(pii.label_examples(docs)))
    masked_row = F.col("row").withField("text", F.col("redacted_text"))
    if "n_chars" in docs.columns:
        masked_row = masked_row.withField(
            "n_chars", F.length("redacted_text").cast(docs.schema["n_chars"].dataType)
        )
    return redacted_df.select(
        F.when(F.size("pii_spans") > 0, masked_row).otherwise(F.col("row")).alias("row")
    ).select("row.*")


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``n_tokens``, ``token_ids`` and ``is_lossless`` (whether the tokens decode back to the original text)."""
    encoded_df = bpe.round_trip(
        repartition_small_scan(docs), bpe.BpeCodec(vocabulary_path(BPE_RANKS_FILE))
    )
    is_lossless = F.col("decoded_text") == F.coalesce("text", F.lit(""))
    return encoded_df.withColumn("is_lossless", is_lossless).drop("decoded_text")


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("personal_data", with_personal_data_masked),
    ("bpe", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    state_store = IterationStateStore()
    for _, stage in STAGES:
        docs, _ = materialize_with_metrics(stage(spark, docs, sf_dir), state_store)
    return docs


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus",
        help="a folder with the Parquet tables documents, labels and benchmark",
    )
    parser.add_argument("output", help="a new folder for the result as Parquet")
    args = parser.parse_args(argv)
    spark = spark or build_session()
    with scratch_scope(spark):
        run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
