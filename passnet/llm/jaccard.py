"""An exact similarity self-join on word shingles using prefix filtering (PPJoin+; Xiao, Wang, Lin and Yu, 2008).

Texts are split on ASCII whitespace, with A-Z lower-cased. Two texts *match* if the Jaccard similarity of their shingle
sets is at least the threshold. With shingles sorted by ascending frequency, matching texts must share a prefix shingle,
so prefix shingles are the join key. The length and positional filters are join conditions. Each remaining candidate
pair goes through the suffix filter and verification once. Exact duplicates are treated as a single text.

Enumerating the pairs in a large near-duplicate group is quadratic, but finding the group is not. Each text is first
compared with one centre text per prefix shingle. After that, only texts in different connected components are paired.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passnet.graph.components import component_leaders
from passnet.llm.shingles import overlaps, build_shingle_sets
from passnet.llm.staging import materialize_to_table, materialize_with_metrics
from passnet.llm.tasks import (
    add_columns,
    text_digest,
    sanitize_text,
    unique_column_name,
)
from passnet.operators.frames import empty_frame
from passnet.settings import MAX_BROADCAST_BYTES, IntSetting

JACCARD_THRESHOLD = 0.75
SHINGLE_WORDS = 5

# Target number of texts per join key on each side. Prefix shingles with more texts are salted into a grid of tiles.
TEXTS_PER_TILE = IntSetting("spark.passnet.llm.tileTexts", 500)

_GROUPS_SCHEMA = "text_id BIGINT, group BIGINT"
_PAIR_SIMILARITY_SCHEMA = "low BIGINT, high BIGINT, similarity DOUBLE"


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum id in the row's connected component of matching texts.

    A text with fewer than ``shingle_words`` words has one shingle. A null text or one without words has none, matches
    nothing and keeps its own id. Rows are keyed by text rather than id, and null ids are ignored for the minimum.
    """
    labels = _PrefixJoin(docs, threshold, shingle_words, id_col, text_col).labels()
    join_key = unique_column_name(docs, "_digest")
    label_col = unique_column_name(docs, "_found")
    lookup = labels.select(
        F.col("digest").alias(join_key),
        F.struct("n_shingles", "component_id").alias(label_col),
    )
    labelled = docs.withColumn(join_key, text_digest(sanitize_text(text_col))).join(
        lookup, join_key
    )
    n_shingles = F.col(label_col)["n_shingles"]
    min_id = F.col(label_col)["component_id"]
    new_columns = {
        "n_shingles": n_shingles,
        "component_id": F.when(n_shingles > 0, min_id).otherwise(F.col(id_col)),
    }
    return labelled.withColumns(new_columns).drop(join_key, label_col)


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the row with the minimum id in each ``near_duplicate_groups`` group, unchanged.

    Rows without words belong to no group and are kept. Rows with the same id and text are deduplicated.
    """
    labels = _PrefixJoin(docs, threshold, shingle_words, id_col, text_col).labels()
    representatives = labels.filter("is_least").select(
        _row_key(F.col("digest"), F.col("first_id")), "is_least"
    )
    text = sanitize_text(text_col)
    has_words = text.rlike(r"[^\x20\x09-\x0D]").alias("has_words")
    keyed_docs = docs.select(
        F.struct("*").alias("row"),
        _row_key(text_digest(text), F.col(id_col)),
        has_words,
    )
    retained_docs = keyed_docs.join(representatives, "key", "left").filter(
        F.col("is_least") | ~F.col("has_words")
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return (
        retained_docs.withColumn("copy", row_number)
        .filter(F.col("copy") == 1)
        .select("row.*")
    )


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return all matching pairs of distinct texts as ``left_id``, ``right_id`` and ``similarity``.

    Each text is identified by its minimum id.
    """
    return _PrefixJoin(docs, threshold, shingle_words, id_col, text_col).all_links()


class _PrefixJoin:
    """Materializes the shingle sets of a corpus, generates candidate pairs by prefix filtering and verifies them."""

    def __init__(
        self,
        docs: DataFrame,
        threshold: float,
        shingle_words: int,
        id_col: str,
        text_col: str,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self._spark = docs.sparkSession
        self._threshold = Fraction(threshold).limit_denominator()
        prefix_length = (
            F.size("tokens") - _multiply_ceil(F.col("n_shingles"), self._threshold) + 1
        )
        token_sets = build_shingle_sets(
            docs, shingle_words, id_col, text_col
        ).withColumn("prefix", prefix_length)
        self._sets = materialize_to_table(
            token_sets.withColumn(
                "tokens", F.when(F.col("prefix") > 0, F.col("tokens"))
            )
        )
        self._linkable = self._sets.filter(F.col("prefix") > 0)
        self._postings = materialize_to_table(self._viable_postings())

    def labels(self) -> DataFrame:
        """Label each text with its ``component_id`` and an ``is_least`` flag marking the group's minimum-id text."""
        groups = self._groups()
        sort_key = F.struct(
            F.isnull("first_id").alias("unnamed"), "first_id", "text_id"
        )
        min_keys = materialize_to_table(
            self._sets.join(groups, "text_id")
            .groupBy("group")
            .agg(F.min(sort_key).alias("least"))
        )
        labelled = self._sets.join(groups.join(min_keys, "group"), "text_id", "left")
        min_key = F.coalesce("least", sort_key)
        return labelled.withColumns(
            {
                "component_id": min_key["first_id"],
                "is_least": min_key["text_id"] == F.col("text_id"),
            }
        )

    def all_links(self) -> DataFrame:
        pairs = self._pairs_across(empty_frame(self._spark, _GROUPS_SCHEMA))
        matches = self._verify(self._filtered(pairs)).dropna()
        for side in ("low", "high"):
            ids = self._linkable.select(
                F.col("text_id").alias(side), F.col("first_id").alias(f"{side}_id")
            )
            matches = matches.join(ids, side)
        ids = F.array_sort(F.array("low_id", "high_id"))
        return matches.select(
            ids[0].alias("left_id"), ids[1].alias("right_id"), "similarity"
        )

    def _groups(self) -> DataFrame:
        """Return the connected components of the texts with at least one match."""
        checked_pairs = self._verify(self._filtered(self._pairs_with_centres()))
        groups = _find_components(checked_pairs.dropna())
        unchecked_pairs = self._filtered(self._pairs_across(groups)).join(
            checked_pairs, ["low", "high"], "left_anti"
        )
        new_edges = self._verify(unchecked_pairs).dropna()
        return (
            groups
            if new_edges.isEmpty()
            else _find_components(checked_pairs.dropna().unionByName(new_edges))
        )

    def _viable_postings(self) -> DataFrame:
        """Build the inverted index: one row per text and prefix token, with the token's ``centre``.

        The centre is the text with the fewest rarer tokens. An entry's ``rest`` counts the token and all tokens after
        it. If that is below the required overlap even with the token's smallest text, the positional filter would
        reject all of the entry's pairs, so it is pruned before the join.
        """
        prefixes = F.posexplode(
            F.slice("tokens", 1, F.col("prefix").cast("int"))
        ).alias("place", "token")
        exploded = self._linkable.select(
            "text_id", "n_shingles", F.size("tokens").alias("shared"), prefixes
        )
        remaining = F.col("shared") - F.col("place")
        size = F.col("n_shingles")
        entry = F.struct(
            (size - remaining).alias("position"),
            remaining.alias("rest"),
            size.alias("size"),
            "text_id",
        )
        postings = exploded.select("token", "text_id", entry.alias("entry"))
        token_stats = postings.groupBy("token").agg(
            F.min("entry").alias("centre"), F.min("entry.size").alias("smallest")
        )
        is_viable = F.col("entry.rest") >= self._needed(
            F.col("entry.size") + F.col("smallest")
        )
        return (
            postings.join(materialize_to_table(token_stats), "token")
            .filter(is_viable)
            .drop("smallest")
        )

    def _pairs_with_centres(self) -> DataFrame:
        return self._postings.filter(
            F.col("text_id") != F.col("centre.text_id")
        ).withColumnRenamed("centre", "partner")

    def _pairs_across(self, groups: DataFrame) -> DataFrame:
        """Pair texts from different groups that share a token, without self-joining the token's largest group."""
        joined = self._postings.drop("centre").join(groups, "text_id", "left")
        tile_size = TEXTS_PER_TILE.of(self._spark)
        postings = joined.withColumn("group", F.coalesce("group", "text_id"))
        token_stats = (
            postings.groupBy("token", "group")
            .count()
            .groupBy("token")
            .agg(
                F.max_by("group", "count").alias("largest"),
                F.ceil((F.sum("count") - F.max("count")) / tile_size).alias("rows"),
                F.ceil(F.sum("count") / tile_size).alias("columns"),
            )
        )
        multi_group_postings = materialize_to_table(
            postings.join(
                materialize_to_table(token_stats.filter(F.col("rows") > 0)), "token"
            )
        )
        left = _replicate_to_tiles(
            multi_group_postings.filter(F.col("group") != F.col("largest")),
            "rows",
            "columns",
        )
        right = _replicate_to_tiles(
            multi_group_postings, "columns", "rows"
        ).withColumnsRenamed({"entry": "partner", "group": "other"})
        return left.join(right, ["token", "rows", "columns"]).filter(
            F.col("group") != F.col("other")
        )

    def _filtered(self, pairs: DataFrame) -> DataFrame:
        """Return the distinct pairs that pass the length and positional filters, with their required overlap."""
        size_cols = ("entry.size", "partner.size")
        id_cols = ("entry.text_id", "partner.text_id")
        total_size = F.col(size_cols[0]) + F.col(size_cols[1])
        min_overlap = self._needed(total_size)
        length_filter = F.least(*size_cols) >= _multiply_ceil(
            F.greatest(*size_cols), self._threshold
        )
        positional_filter = F.least("entry.rest", "partner.rest") >= min_overlap
        return (
            pairs.filter(length_filter & positional_filter)
            .groupBy(F.least(*id_cols).alias("low"), F.greatest(*id_cols).alias("high"))
            .agg(
                F.min("token").alias("token"),
                F.min(total_size).alias("both"),
                F.min(min_overlap).alias("needed"),
            )
        )

    def _needed(self, total_size: Column) -> Column:
        """Return the minimum overlap for two shingle sets of this combined size to reach the threshold."""
        return _multiply_ceil(total_size, self._threshold / (1 + self._threshold))

    def _verify(self, candidates: DataFrame) -> DataFrame:
        """Return each candidate pair with its ``similarity``, which is null if below the threshold."""
        pairs, metrics = materialize_with_metrics(candidates)
        if not metrics["rows"]:
            return empty_frame(self._spark, _PAIR_SIMILARITY_SCHEMA)
        candidate_ids = pairs.select(
            F.explode(F.array("low", "high")).alias("text_id")
        ).distinct()
        candidate_sets = self._linkable.select("text_id", "tokens").join(
            candidate_ids, "text_id", "left_semi"
        )
        token_sets, metrics = materialize_with_metrics(
            candidate_sets, size=F.sum(F.size("tokens") * 8 + 64)
        )
        if metrics["size"] <= MAX_BROADCAST_BYTES.of(self._spark):
            token_sets = F.broadcast(token_sets)
        for side in ("low", "high"):
            pairs = pairs.join(token_sets.toDF(side, f"{side}_tokens"), side)
        inputs = [
            F.col(name) for name in ("low_tokens", "high_tokens", "token", "needed")
        ]
        overlap = F.col("overlap")
        similarity = F.when(
            overlap >= F.col("needed"), overlap / (F.col("both") - overlap)
        ).alias("similarity")
        return materialize_to_table(
            add_columns(pairs, inputs, "overlap BIGINT", overlaps).select(
                "low", "high", similarity
            )
        )


def _replicate_to_tiles(
    postings: DataFrame, salt_axis: str, replica_axis: str
) -> DataFrame:
    """Salt each posting along one axis of its token's tile grid and replicate it along the other."""
    salt = F.pmod(F.xxhash64("text_id"), F.col(salt_axis)).alias(salt_axis)
    replicas = F.explode(F.sequence(F.lit(0), F.col(replica_axis) - 1)).alias(
        replica_axis
    )
    return postings.select("token", "group", "entry", salt, replicas)


def _find_components(pairs: DataFrame) -> DataFrame:
    edges = pairs.select(
        F.col("low").cast("string").alias("src"),
        F.col("high").cast("string").alias("dst"),
    )
    components = component_leaders(edges).select(
        F.col("player").cast("long"), F.col("leader").cast("long")
    )
    return materialize_to_table(components.toDF("text_id", "group"))


def _multiply_ceil(count: Column, ratio: Fraction) -> Column:
    """Compute ``ceil(count * ratio)`` using integer arithmetic."""
    return F.call_function(
        "div",
        count * ratio.numerator + (ratio.denominator - 1),
        F.lit(ratio.denominator),
    )


def _row_key(digest: Column, doc_id: Column) -> Column:
    """Build a composite key from the text digest and id, so duplicate texts do not cause partition skew."""
    return F.concat(
        digest, F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")
    ).alias("key")
