"""Predefined queries over a corpus directory with one Parquet table, ``<name>.parquet``, per input type.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text) and
``embeddings`` (vec_id, embedding). Large outputs are reported as SHA-256 digests, so that runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passnet.llm import bpe, pii
from passnet.llm.decontamination import benchmark_overlap
from passnet.llm.jaccard import near_duplicate_groups
from passnet.llm.language import identify_languages, train_language_model
from passnet.llm.licenses import scan_licenses
from passnet.llm.neighbours import build_index, nearest_neighbours
from passnet.llm.pii_patterns import PII_KINDS
from passnet.llm.substrings import remove_repeated_spans
from passnet.llm.tasks import sanitize_text
from passnet.llm.token_counts import count_tokens
from passnet.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity
from passnet.llm.vocabulary import vocabulary_path
from passnet.operators.frames import repartition_small_scan
from passnet.sources.dataset import get_table_path

BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOKEN_COUNT_TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
QUERY_EVERY, NEIGHBOURS = 20, 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, name))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    codec = bpe.BpeCodec(vocabulary_path(BPE_RANKS_FILE))
    return bpe.round_trip(
        _read_document_texts(spark, data_dir), codec, packed=True
    ).select(
        "doc_id",
        "n_tokens",
        _sha256("token_ids").alias("ids_sha256"),
        _sha256("decoded_text").alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the minimum id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.select("doc_id", "n_shingles", "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return each document's word counts and a digest of the remaining text."""
    single_spaced = F.trim(
        F.regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    deduped_df = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", _sha256(single_spaced).alias("kept_sha256")
    )


def document_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's spans of personal data, with counts and a digest of those that the patterns find."""

    def serialize_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", *(span[field] for field in fields))
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = _read_document_texts(spark, data_dir)
    pattern_spans = F.filter("pii_spans", lambda span: span["by_pattern"])
    return pii.detect_pii(docs, pii.train_tagger(pii.label_examples(docs))).select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        _sha256(serialize_spans(pattern_spans)).alias("base_sha256"),
        serialize_spans(F.col("pii_spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A fifth of the labels are held out for evaluation."""
    docs = _read_document_texts(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    score = F.col("toxicity")
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= THRESHOLD).cast("int").alias("predicted"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license, if any, and all licenses it mentions."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "license",
        "license_dice",
        F.array_join("licenses.license", ",").alias("licenses"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest neighbours of every twentieth embedding, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "vec_id", F.col("vec_id").cast("long")
    )
    return nearest_neighbours(
        build_index(vectors),
        vectors.filter(F.col("vec_id") % QUERY_EVERY == 0),
        NEIGHBOURS,
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap a benchmark passage, and which benchmark items match."""
    return benchmark_overlap(
        _read_document_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds the model's context window."""
    return count_tokens(
        _read_document_texts(spark, data_dir),
        vocabulary_path(TOKEN_COUNT_TOKENIZER_FILE),
    ).select(
        "doc_id",
        F.octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out from training."""
    held_out = _in_fold(1, of=3)
    model = train_language_model(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    return identify_languages(_read_document_texts(spark, data_dir), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        "family_pred",
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _sha256(value: Column | str) -> Column:
    return F.sha2(value, 256)
