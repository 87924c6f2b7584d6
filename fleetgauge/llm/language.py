"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed letter 1-, 2- and 3-grams. Spherical
k-means fits several centroids per language to cover different styles and scripts. A text is assigned the
language of the centroid with the highest cosine similarity, and is rejected if that similarity is far
below what is typical for its length. Rejected and misclassified training texts are clustered in a second
pass, so that a script gets a centroid no matter how rare it is within a language.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import to_list_array, changes, from_list_array, row_sums
from fleetgauge.llm.documents import annotate_texts, sum_over_texts
from fleetgauge.llm.texts import fold_characters
from fleetgauge.workspace import materialize_step

UNDETERMINED = "und"
MAX_LANGUAGES = 256
_FEATURE_BITS = 15
_FEATURES = 1 << _FEATURE_BITS
# An odd multiplier: 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B1
_CLUSTERING_ROUNDS = 25
# Clusters below the minimum size are noise. Those below the minimum share of a language must be cohesive and distinct.
_LEAST_CLUSTER_TEXTS = 10
_LEAST_CLUSTER_SHARE = 0.08
# Minimum cosine similarity for two centroids to represent the same kind of text.
_SIMILARITY_THRESHOLD = 0.8
_CLUSTER_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "centroid": pa.list_(pa.float32()),
        "documents": pa.float64(),
        "is_sound": pa.bool_(),
    }
)


class _SparseVectors(NamedTuple):
    """Sparse vectors stored as a ragged array (CSR layout)."""

    features: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        products = (
            centroid.take(self.features) * self.weights for centroid in centroids
        )
        return np.column_stack(
            [row_sums(product, self.offsets) for product in products]
        )


@dataclass(frozen=True)
class LanguageCentroids:
    """Nearest-centroid classifier. ``least_cosines`` holds the rejection threshold for each length in ``letters``."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    letters: tuple[float, ...] = (0.0,)
    least_cosines: tuple[float, ...] = (0.0,)

    def classify(self, texts: pa.Array) -> tuple:
        counts, n_letters = _count_ngrams(texts)
        cosines = np.zeros((len(texts), 1))
        if self.languages:
            cosines = _normalized_tf_idf(counts, self.idf).cosines(self.centroids)
        nearest = np.where(n_letters > 0, cosines.argmax(axis=1), len(self.languages))
        scores = cosines.max(axis=1).astype(np.float64).clip(0, 1)
        rejected = (n_letters == 0) | (
            scores < np.interp(n_letters, self.letters, self.least_cosines)
        )
        return (
            pa.array([*self.languages, UNDETERMINED]).take(nearest),
            scores,
            rejected,
            n_letters,
        )


def fit_languages(
    labelled: DataFrame,
    centroids_per_language: int = 4,
    sample_size: int = 1000,
    threshold_scale: float = 0.5,
) -> LanguageCentroids:
    """Fit a language classifier on ``text`` and ``lang``, ignoring rows where ``lang`` is null.

    Document frequencies and rejection thresholds use all labelled rows. Centroids are fitted on at most
    ``sample_size`` texts per language, and additional ones on at most as many outliers: texts that the
    first-pass centroids reject or misclassify. The rejection threshold is ``threshold_scale`` times a lower
    bound on the cosine similarity of training texts of similar length (mean minus two standard deviations).
    To bound the model size, raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled = labelled.filter(F.col("lang").isNotNull()).select(
        "doc_id", "text", F.col("lang").cast("string")
    )
    idf = _inverse_document_frequencies(labelled)

    def fit_clusters(texts: pa.Table) -> list[tuple]:
        centroids = _spherical_k_means(_extract_vectors(texts), centroids_per_language)
        return [(centroid, len(texts) / len(centroids), True) for centroid in centroids]

    def build_calibrated_model(clusters: pa.Table) -> LanguageCentroids:
        model = LanguageCentroids(
            idf, clusters["lang"].to_pylist(), _extract_centroids(clusters)
        )
        n_letters, lower_bounds = _compute_cosine_thresholds(
            identify_languages(labelled, model)
        )
        return replace(
            model,
            letters=(0.0, *n_letters),
            least_cosines=(0.0, *threshold_scale * lower_bounds),
        )

    primary = _cluster_samples(labelled, idf, sample_size, fit_clusters)
    model = build_calibrated_model(primary)
    thresholds = (model.letters, model.least_cosines)
    outliers = identify_languages(labelled, model).filter(F.col("n_letters") > 0)
    outliers = materialize_step(
        outliers.filter(F.col("rejected") | (F.col("lang_pred") != F.col("lang")))
    )
    secondary = _cluster_samples(
        outliers, idf, sample_size, lambda texts: _cluster_outliers(texts, thresholds)
    )
    secondary = _select_distinctive_clusters(secondary, primary)
    return (
        build_calibrated_model(pa.concat_tables([primary, secondary]).sort_by("lang"))
        if len(secondary)
        else model
    )


def identify_languages(docs: DataFrame, model: LanguageCentroids) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity, 0 to 1), ``rejected`` and ``n_letters``.

    Predictions use the full text and no other column. Null texts and texts without letters are labelled
    ``und`` and rejected. All others get the nearest language, even if rejected, with ties broken
    alphabetically. A model with no languages labels every text ``und`` and rejects only those without
    letters. Duplicate rows are preserved.
    """
    return annotate_texts(
        docs,
        model.classify,
        "lang_pred string, score double, rejected boolean, n_letters long",
    )


def _count_ngrams(texts: pa.Array) -> tuple[_SparseVectors, np.ndarray]:
    """Count each text's n-grams (a letter alone, with the previous character, and with both neighbours) and letters."""
    code_points, offsets = fold_characters(texts, np.strings.isalpha)
    text_keys = np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
    is_letter = code_points != 0
    # Non-letters get a sentinel text key that sorts last, so they can be dropped after sorting.
    key_prefixes = np.where(
        is_letter, np.repeat(text_keys[:-1], np.diff(offsets)), text_keys[-1]
    )[1:-1]
    keys = np.empty((3, len(key_prefixes)), np.uint32)
    ngram_hashes = np.uint32(0)
    for row, characters in zip(
        keys, (code_points[1:-1], code_points[:-2], code_points[2:])
    ):
        ngram_hashes = (ngram_hashes + characters) * _HASH_MULTIPLIER
        np.bitwise_or(ngram_hashes >> (32 - _FEATURE_BITS), key_prefixes, out=row)
    keys = keys.ravel()
    keys.sort()
    keys = keys[: np.searchsorted(keys, text_keys[-1])]
    run_starts = np.flatnonzero(changes(keys))
    counts = np.diff(run_starts, append=len(keys)).astype(np.float32)
    keys = keys[run_starts]
    vectors = _SparseVectors(
        (keys & (_FEATURES - 1)).astype(np.intp),
        counts,
        np.searchsorted(keys, text_keys),
    )
    return vectors, row_sums(is_letter, offsets, np.int64)


def _normalized_tf_idf(counts: _SparseVectors, idf: np.ndarray) -> _SparseVectors:
    weights = np.sqrt(counts.weights) * idf.take(counts.features)
    norms = np.sqrt(row_sums(weights * weights, counts.offsets))
    return counts._replace(weights=weights / np.repeat(norms, np.diff(counts.offsets)))


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    def accumulate(total: np.ndarray, texts: pa.Array) -> None:
        total[:-1] += np.bincount(_count_ngrams(texts)[0].features, minlength=_FEATURES)
        total[-1] += len(texts)

    totals = sum_over_texts(docs, accumulate, (_FEATURES + 1,))
    return (1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))).astype(np.float32)


def _downsample_by_language(labelled: DataFrame, target_rows: int) -> DataFrame:
    """Downsample each language to at most about ``target_rows``, adding the deterministic sampling key ``draw``."""
    lang_counts = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).toArrow()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    sampling_key = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / 2**53
    with_counts = labelled.join(
        F.broadcast(labelled.sparkSession.createDataFrame(lang_counts)), "lang"
    )
    return with_counts.withColumn("draw", sampling_key).filter(
        F.col("draw") * F.col("count") < target_rows
    )


def _cluster_samples(
    labelled: DataFrame,
    idf: np.ndarray,
    sample_size: int,
    fit_clusters: Callable[[pa.Table], list[tuple]],
) -> pa.Table:
    """Cluster a sample of each language and return a table with ``_CLUSTER_SCHEMA``.

    ``fit_clusters`` returns a ``(centroid, size, valid)`` tuple for each cluster.
    """

    def vectorize(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        features, weights, offsets = _normalized_tf_idf(_count_ngrams(texts)[0], idf)
        return to_list_array(features.astype(np.int32), offsets), to_list_array(
            weights, offsets
        )

    def cluster_language(texts: pa.Table) -> pa.Table:
        lang = texts["lang"][0].as_py()
        weight = texts["count"][0].as_py() / len(texts)
        rows = (
            (lang, centroid, size * weight, valid)
            for centroid, size, valid in fit_clusters(texts.sort_by("rank"))
        )
        return pa.Table.from_pylist(
            [dict(zip(_CLUSTER_SCHEMA.names, row)) for row in rows], _CLUSTER_SCHEMA
        )

    return (
        annotate_texts(
            _downsample_by_language(labelled, 2 * sample_size),
            vectorize,
            "features array<int>, weights array<float>",
        )
        .filter(F.size("features") > 0)
        .drop("doc_id", "text")
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("rank") <= sample_size)
        .groupBy("lang")
        .applyInArrow(
            cluster_language,
            "lang string, centroid array<float>, documents double, is_sound boolean",
        )
        .toArrow()
        .sort_by("lang")
    )


def _extract_vectors(texts: pa.Table) -> _SparseVectors:
    return _SparseVectors(
        from_list_array(texts["features"])[0].astype(np.intp),
        *from_list_array(texts["weights"]),
    )


def _extract_centroids(clusters: pa.Table) -> np.ndarray:
    return from_list_array(clusters["centroid"])[0].reshape(-1, _FEATURES)


def _cluster_outliers(outliers: pa.Table, thresholds: tuple) -> list[tuple]:
    """Cluster one language's outliers, separately for rejected texts and for each wrongly predicted language.

    A cluster is valid if at least ``_LEAST_CLUSTER_TEXTS`` of its texts, and at least half of them, would be
    accepted by their leave-one-out centroid and are much closer to it than to any existing centroid.
    Mislabelled texts fail the second condition. Duplicate texts count once.
    """
    predicted_langs = pc.if_else(
        outliers["rejected"], UNDETERMINED, outliers["lang_pred"]
    )
    clusters = []
    for predicted_lang in predicted_langs.unique().to_pylist():
        texts = outliers.filter(pc.equal(predicted_langs, predicted_lang))
        vectors = _extract_vectors(texts)
        scores = texts["score"].to_numpy()
        centroids = _refine_centroids(vectors, _init_leader_clusters(vectors), least=1)
        cosines = vectors.cosines(centroids)
        min_scores = np.maximum(
            np.interp(texts["n_letters"].to_numpy(), *thresholds),
            scores / _SIMILARITY_THRESHOLD,
        )
        for cluster_id, centroid in enumerate(centroids):
            members = np.flatnonzero(cosines.argmax(axis=1) == cluster_id)
            sum_norm = cosines[members, cluster_id].sum(dtype=np.float64)
            sims, first_indices, counts = np.unique(
                cosines[members, cluster_id], return_index=True, return_counts=True
            )
            loo_norms = np.sqrt(
                np.maximum(sum_norm**2 - 2 * counts * sum_norm * sims + counts**2, 1)
            )
            n_accepted = np.count_nonzero(
                (sum_norm * sims - counts) / loo_norms
                >= min_scores[members[first_indices]]
            )
            is_valid = bool(n_accepted >= max(_LEAST_CLUSTER_TEXTS, len(sims) / 2))
            if is_valid or predicted_lang == UNDETERMINED:
                clusters.append((centroid, len(members), is_valid))
    return clusters


def _select_distinctive_clusters(secondary: pa.Table, primary: pa.Table) -> pa.Table:
    """Keep the valid secondary clusters that are specific to their language.

    Similar clusters must make up over twice the share of that language as their summed shares of all other
    languages. Noise occurs evenly across labels, so it gets no centroid.
    """
    if not len(secondary):
        return secondary
    langs = secondary["lang"].to_numpy()
    centroids = _extract_centroids(secondary)
    lang_totals = (langs[:, None] == primary["lang"].to_numpy()) @ primary[
        "documents"
    ].to_numpy()
    shares = secondary["documents"].to_numpy() / lang_totals
    similar = centroids @ centroids.T >= _SIMILARITY_THRESHOLD
    same_lang = langs[:, None] == langs
    return secondary.filter(
        secondary["is_sound"].to_numpy()
        & ((similar & same_lang) @ shares > 2 * ((similar & ~same_lang) @ shares))
    )


def _init_leader_clusters(vectors: _SparseVectors) -> np.ndarray:
    """Compute initial assignments by leader clustering, with no fixed number of clusters.

    Each leader is grouped with the unassigned texts that are at least half as similar as its nearest neighbour.
    """
    assignments = np.full(len(vectors.offsets) - 1, -1)
    while (unassigned := assignments < 0).any():
        leader = unassigned.argmax()
        leader_vector = np.zeros((1, _FEATURES), np.float32)
        leader_slice = slice(*vectors.offsets[leader : leader + 2])
        leader_vector[0, vectors.features[leader_slice]] = vectors.weights[leader_slice]
        cosines = vectors.cosines(leader_vector)[:, 0]
        assignments[
            unassigned
            & (cosines >= cosines[cosines < cosines[leader]].max(initial=0) / 2)
        ] = leader
    # Merge undersized clusters into a single initial cluster.
    assignments[np.bincount(assignments)[assignments] < _LEAST_CLUSTER_TEXTS] = -1
    return np.unique(assignments, return_inverse=True)[1]


def _spherical_k_means(vectors: _SparseVectors, max_k: int) -> np.ndarray:
    n_texts = len(vectors.offsets) - 1
    min_size = max(_LEAST_CLUSTER_TEXTS, _LEAST_CLUSTER_SHARE * n_texts)
    return _refine_centroids(
        vectors,
        np.arange(n_texts) % max(1, min(max_k, int(n_texts // min_size))),
        min_size,
    )


def _refine_centroids(
    vectors: _SparseVectors, assignments: np.ndarray, least: float
) -> np.ndarray:
    """Fit k-means centroids from the initial ``assignments``, dropping clusters with fewer than ``least`` texts."""
    for _ in range(_CLUSTERING_ROUNDS):
        sizes = np.bincount(assignments)
        flat_indices = (
            np.repeat(assignments * _FEATURES, np.diff(vectors.offsets))
            + vectors.features
        )
        sums = np.bincount(
            flat_indices, vectors.weights, len(sizes) * _FEATURES
        ).reshape(-1, _FEATURES)
        sums = sums[sizes >= min(least, sizes.max())]
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(
            np.float32
        )
        previous_assignments = assignments
        assignments = vectors.cosines(centroids).argmax(axis=1)
        if np.array_equal(previous_assignments, assignments):
            break
    return centroids


def _compute_cosine_thresholds(predictions: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean letter count and a similarity lower bound (mean - 2 * stddev) per log2 length bucket."""
    # Deduplicate so that repeated texts count once.
    scores = (
        predictions.filter(F.col("n_letters") > 0)
        .select("n_letters", "score")
        .distinct()
    )
    bound = F.avg("score") - 2 * F.stddev_pop("score")
    stats = scores.groupBy(F.floor(F.log2("n_letters"))).agg(
        F.avg("n_letters").alias("letters"), bound.alias("usual")
    )
    stats = stats.toArrow().sort_by("letters")
    # Enforce monotonicity so that a sparse bucket cannot give short texts a higher threshold than longer ones.
    return (
        stats["letters"].to_numpy(),
        np.minimum.accumulate(stats["usual"].to_numpy()[::-1])[::-1],
    )
