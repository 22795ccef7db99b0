"""Hierarchical language identification: predict the language family, then the language within it.

Each stage uses one-vs-one linear support vector machines (SVMs) on character n-grams. The SVM for two similar languages
is trained only on their examples, so it learns what distinguishes them from each other rather than from the rest.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passnet.llm.arrays import lists
from passnet.llm.char_ngrams import SparseRows, count_ngrams, sigmoid
from passnet.llm.staging import bounded_sample
from passnet.llm.tasks import add_columns, share, sanitize_text

UNDETERMINED = "und"
MAX_EXAMPLES = 4_000

# ISO 639-1 codes grouped by language family branch. An unlisted language is treated as its own family.
FAMILIES = {
    "Germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
        "yi",
    ),
    "Romance": ("ca", "co", "es", "fr", "gl", "it", "la", "oc", "pt", "rm", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Indo-Aryan": ("as", "bn", "gu", "hi", "mr", "ne", "or", "pa", "sd", "si", "ur"),
    "Iranian": ("fa", "ku", "ps", "tg"),
    "Uralic": ("et", "fi", "hu"),
    "Turkic": ("az", "ba", "kk", "ky", "tk", "tr", "tt", "ug", "uz"),
    "Semitic": ("am", "ar", "he", "mt", "ti"),
    "Dravidian": ("kn", "ml", "ta", "te"),
    "Austronesian": ("id", "jv", "mg", "ms", "su", "tl"),
    "Bantu": ("rw", "sn", "sw", "xh", "zu"),
}

_NGRAM_ORDERS = (1, 2, 3, 4)
_HASH_BITS = 15
_LETTER_PATTERN = r"\p{L}"

_SVM_COST = 1.0
_EPOCHS = 8

# Slope of the sigmoid that maps a margin to a confidence. A text exactly on the SVM margin scores 0.95.
_CONFIDENCE_SLOPE = 3.0


class FeatureVector(NamedTuple):
    """A sparse, L2-normalised vector of a text's hashed n-gram features."""

    columns: np.ndarray
    values: np.ndarray


class OneVsOneClassifier:
    """Fits one SVM per pair of classes. Predicts the class with the most votes, breaking ties by margin, then name."""

    def __init__(self, examples: Mapping[str, Sequence[FeatureVector]]):
        self._classes = sorted(examples)
        pairs = list(combinations(self._classes, 2))
        self._weights = np.zeros((1 << _HASH_BITS, len(pairs)), np.float32)
        for pair_index, (pos, neg) in enumerate(pairs):
            self._weights[:, pair_index] = fit_svm(examples[pos], examples[neg])
        self._sides = np.array(
            [
                [(label == pos) - (label == neg) for pos, neg in pairs]
                for label in self._classes
            ]
        )

    def decide(self, vectors: Sequence[FeatureVector]) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted class and confidence for each vector.

        The confidence is based on the predicted class's smallest pairwise margin, and is 1 if there is only one class.
        """
        margins = np.array(
            [
                values @ self._weights.take(columns, axis=0)
                for columns, values in vectors
            ]
        )
        scores = np.sign(margins) @ self._sides.T + np.tanh(margins @ self._sides.T)
        predictions = scores.argmax(axis=1)
        signs = self._sides[predictions]
        min_margins = np.min(margins * signs, axis=1, where=signs != 0, initial=np.inf)
        return np.array(self._classes, object)[predictions], sigmoid(
            _CONFIDENCE_SLOPE * min_margins
        )


class LanguageModel:
    """A language family classifier, plus one language classifier per family."""

    def __init__(
        self,
        examples: Mapping[str, Sequence[FeatureVector]],
        families: Mapping[str, Sequence[str]],
    ):
        family_by_language = {
            language: family
            for family, languages in families.items()
            for language in languages
        }
        examples_by_family: dict[str, dict[str, Sequence[FeatureVector]]] = {}
        for language in sorted(examples):
            examples_by_family.setdefault(
                family_by_language.get(language, language), {}
            )[language] = examples[language]
        pooled = {
            family: [v for vectors in languages.values() for v in vectors]
            for family, languages in examples_by_family.items()
        }
        self._families = OneVsOneClassifier(pooled)
        self._within = {
            family: OneVsOneClassifier(languages)
            for family, languages in examples_by_family.items()
        }

    def identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the predicted family, language and confidence for each text."""
        families, languages = np.full((2, len(texts)), UNDETERMINED, object)
        confidences = np.zeros(len(texts))
        valid_rows = np.flatnonzero(pc.match_substring_regex(texts, _LETTER_PATTERN))
        if self._within and len(valid_rows):
            vectors = _as_vectors(_extract_features(texts.take(valid_rows)))
            families[valid_rows], confidences[valid_rows] = self._families.decide(
                vectors
            )
            for family in set(families[valid_rows]):
                indices = np.flatnonzero(families[valid_rows] == family)
                languages[valid_rows[indices]], lang_scores = self._within[
                    family
                ].decide([vectors[i] for i in indices])
                confidences[valid_rows[indices]] *= lang_scores
        return families, languages, confidences


def train_language_model(
    docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train on at most ``max_examples`` distinct full texts, sampled by hash with an equal quota per language.

    Rows with a null language and texts without letters are ignored.
    """
    labelled_df = docs.select(
        F.col(lang_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    )
    valid_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )

    def extract_feature_lists(texts: pa.Array) -> tuple:
        features = _extract_features(texts)
        return tuple(
            lists(array, features.rows, features.height)
            for array in (features.columns, features.values)
        )

    sample_df = bounded_sample(valid_df, max_examples, by="lang").withColumn(
        "lot", F.xxhash64("text")
    )
    features_df = add_columns(
        sample_df,
        [F.col("text")],
        "columns ARRAY<INT>, values ARRAY<FLOAT>",
        extract_feature_lists,
    )
    table = features_df.drop("text").toArrow().sort_by("lot")
    vectors = _as_vectors(
        SparseRows.from_lists(
            table["columns"], pc.list_flatten(table["values"]).to_numpy()
        )
    )
    examples: dict[str, list[FeatureVector]] = {}
    for language, vector in zip(table["lang"].to_pylist(), vectors):
        examples.setdefault(language, []).append(vector)
    return LanguageModel(examples, families)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``family_pred``, ``lang_pred`` and a ``lang_score`` from 0 to 1, without a shuffle.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model had no training data.
    """
    broadcast_model = share(docs.sparkSession, model)
    schema = "family_pred STRING, lang_pred STRING, lang_score DOUBLE"
    return add_columns(
        docs,
        [sanitize_text(text_col)],
        schema,
        lambda texts: broadcast_model.value.identify(texts),
    )


def fit_svm(
    positives: Sequence[FeatureVector], negatives: Sequence[FeatureVector]
) -> np.ndarray:
    """Minimise the hinge loss by dual coordinate descent (Hsieh et al., 2008), with balanced class weights."""
    n_examples = len(positives) + len(negatives)
    classes = ((positives, 1.0), (negatives, -1.0))
    examples = [
        (*vector, label, _SVM_COST * n_examples / (2 * len(vectors)))
        for vectors, label in classes
        for vector in vectors
    ]
    weights = np.zeros(1 << _HASH_BITS, np.float32)
    alphas = [0.0] * n_examples
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for index in rng.permutation(n_examples).tolist():
            columns, values, label, upper_bound = examples[index]
            neg_gradient = 1 - label * float(values @ weights.take(columns))
            if (
                delta := min(max(alphas[index] + neg_gradient, 0), upper_bound)
                - alphas[index]
            ):
                alphas[index] += delta
                weights[columns] += delta * label * values
    return weights


def _extract_features(texts: pa.Array) -> SparseRows:
    """Return square roots of relative n-gram frequencies, which gives unit L2 norm and dampens frequent n-grams."""
    counts = count_ngrams(texts, _NGRAM_ORDERS, _HASH_BITS)
    offsets = counts.offsets()
    totals = np.repeat(
        np.add.reduceat(counts.values, offsets[:-1]).astype(np.float32),
        np.diff(offsets),
    )
    return counts._replace(values=np.sqrt(counts.values.astype(np.float32) / totals))


def _as_vectors(matrix: SparseRows) -> list[FeatureVector]:
    return [
        FeatureVector(matrix.columns[start:stop], matrix.values[start:stop])
        for start, stop in pairwise(matrix.offsets())
    ]
