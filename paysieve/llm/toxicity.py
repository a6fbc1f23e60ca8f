"""Toxicity scoring with multiple-instance learning: sentence scores from document-level labels.

A sentence is toxic with probability sigmoid(bias + sum of its feature weights), and a document is
toxic if any sentence is: P = 1 - prod(1 - p), a noisy-OR. Fitting this model attributes each label
to the sentences that explain it, so a single insult is not diluted by a long text and the offending
sentences can be reported.

Features are hashed words and word prefixes, which generalize to unseen inflections. Spark counts
them by label and selects those that are significantly more frequent in toxic documents. This
reduces each labelled document to a small sparse representation, on which the weights are fitted.
Scoring requires no shuffle.
"""

import math
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm.batches import (
    annotate_documents,
    sizes_to_offsets,
    list_array,
    map_text_batches,
    parent_and_local_indices,
)
from paysieve.llm.corpus import (
    read_table,
    select_texts,
    unwrap_documents,
    wrap_documents,
)
from paysieve.llm.words import (
    as_strings,
    to_bytes_and_offsets,
    hash_values,
    mix64,
    split_sentences,
    split_words,
)
from paysieve.session import materialize

THRESHOLD = 0.5
FOLDS = 5

_PREFIX_BYTES = range(4, 10)
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_OTHER_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]+"
_NO_FEATURE = 0
# Prior log-odds: a sentence without features is toxic about once in 8,000.
_PRIOR_BIAS = -9.0


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling, feature selection and optimizer settings.

    Training uses at most ``max_documents`` labelled documents, sampled by hash, and downsamples
    further if they contain more than about ``max_hits`` occurrences of the selected features. The
    top ``max_features`` by G statistic are selected, among those with a statistic of at least
    ``min_evidence`` that are at least ``min_lift`` times as frequent in toxic documents as in
    others. ``penalty`` is the L2 regularization strength.
    """

    max_documents: int = 200_000
    max_hits: int = 2_000_000
    max_features: int = 50_000
    min_evidence: float = 8.0
    min_lift: float = 4.0
    penalty: float = 0.003
    steps: int = 400


class SentenceModel(NamedTuple):
    """Sorted feature hashes, their weights, and the log-odds of a sentence without features."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set reserved for evaluation."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(False))


def train_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SentenceModel:
    """Train a model on ``labels``, which has the columns ``doc_id`` and ``toxic`` (0 or 1).

    Label rows containing a null are ignored, and conflicting labels resolve to toxic. Unless both
    classes are present, the returned model scores every sentence as non-toxic.
    """
    hash_bucket = F.pmod(F.xxhash64("doc_id"), labels.count() or 1)
    sampled_labels = materialize(
        labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("boolean"))
        .dropna()
        .filter(hash_bucket < config.max_documents)
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(config.max_documents)
    )
    labelled_docs = select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    features = _select_features(labelled_docs, config)
    if not len(features):
        return SentenceModel(features, np.zeros(0), -math.inf)
    return _fit_noisy_or(
        features,
        _collect_training_bags(labelled_docs, features, config.max_hits),
        config,
    )


def score_toxicity(
    docs: DataFrame, model: SentenceModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add the columns ``score`` (from 0 to 1, depending only on the text) and ``offending``.

    ``offending`` lists the ``start``, ``end`` (in code points) and ``score`` of the sentences that
    reach ``threshold``, or of the highest-scoring ones if only the combined score reaches it. A
    null or empty text has no sentences and scores 0.
    """

    def score_batch(batch: pa.RecordBatch) -> list:
        sentences = _SentenceBatch(batch["text"])
        doc_indices = sentences.owners
        doc_offsets = sentences.bounds
        hit_sentences, hit_features = sentences.hits(model.features)
        logits = model.bias + np.bincount(
            hit_sentences, model.weights[hit_features], len(doc_indices)
        )
        hazards = np.logaddexp(0, logits)
        sentence_scores = -np.expm1(-hazards)
        doc_scores = -np.expm1(
            -np.bincount(doc_indices, hazards, len(batch)).astype(float)
        )

        max_scores = np.zeros(len(batch))
        np.maximum.at(max_scores, doc_indices, sentence_scores)
        cutoffs = np.where(
            doc_scores >= threshold, np.minimum(max_scores, threshold), np.inf
        )
        flagged = np.flatnonzero(sentence_scores >= cutoffs[doc_indices])
        fields = [*sentences.spans(flagged), sentence_scores[flagged]]
        offending = pa.StructArray.from_arrays(fields, ["start", "end", "score"])
        return [
            batch["text"],
            doc_scores,
            list_array(offending, np.searchsorted(flagged, doc_offsets)),
        ]

    offending_ddl = "offending array<struct<start:long,end:long,score:double>>"
    return annotate_documents(
        docs, score_batch, f"text string, score double, {offending_ddl}"
    )


def drop_toxic(
    docs: DataFrame, model: SentenceModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    scored = score_toxicity(wrap_documents(docs), model, threshold)
    return unwrap_documents(
        scored.filter(F.col("score") < threshold).select("rest", "text"), docs
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out(F.col("doc_id")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the labels, then score every document and locate its offending spans."""
    texts = select_texts(read_table(spark, data_dir))
    spans = F.transform(
        "offending", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return score_toxicity(
        texts, train_model(texts, training_labels(spark, data_dir))
    ).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        F.array_join(spans, ",").alias("offending"),
    )


class _SentenceBatch:
    """The sentences of a batch of texts, indexed across the batch, and their word features."""

    def __init__(self, texts: pa.Array) -> None:
        sentences_per_text = list(map(split_sentences, as_strings(texts)))
        self.bounds = sizes_to_offsets(list(map(len, sentences_per_text)))
        self.owners, _ = parent_and_local_indices(np.diff(self.bounds))
        self._texts = pa.array(
            list(chain.from_iterable(sentences_per_text)), pa.string()
        )

        normalized = pc.replace_substring_regex(
            pc.utf8_lower(self._texts), _OTHER_SEPARATORS, " "
        )
        words, word_offsets = split_words(normalized, _SEPARATORS)
        encoded = words.dictionary_encode()
        self._word_sentences, _ = parent_and_local_indices(np.diff(word_offsets))
        self._words = encoded.indices.to_numpy()
        self._features = _word_features(encoded.dictionary)

    def spans(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each given sentence's start and end in its text, excluding trailing whitespace."""
        char_offsets = sizes_to_offsets(pc.utf8_length(self._texts).to_numpy())
        starts = char_offsets[indices] - char_offsets[self.bounds[self.owners[indices]]]
        trimmed = pc.utf8_rtrim_whitespace(self._texts.take(indices))
        return starts, starts + pc.utf8_length(trimmed).to_numpy()

    def hits(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (sentence, feature) index pairs that match ``features``."""
        matches = pc.index_in(pa.array(self._features.ravel()), pa.array(features))
        feature_indices = matches.fill_null(-1).to_numpy().reshape(self._features.shape)
        matched_words = np.flatnonzero((feature_indices >= 0).any(axis=1)[self._words])
        return _distinct_pairs(
            self._word_sentences[matched_words],
            feature_indices[self._words[matched_words]],
        )

    def features_by_text(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all feature hashes and the distinct (text, feature) index pairs."""
        features, feature_indices = np.unique(self._features, return_inverse=True)
        feature_indices = np.where(
            self._features == _NO_FEATURE,
            -1,
            feature_indices.reshape(self._features.shape),
        )
        text_indices, word_indices = _distinct_pairs(
            self.owners[self._word_sentences], self._words[:, None]
        )
        return features, *_distinct_pairs(text_indices, feature_indices[word_indices])


def _word_features(words: pa.BinaryArray) -> np.ndarray:
    """Return one row of hashes per word: the whole word, then each prefix it is long enough for."""
    data, offsets = to_bytes_and_offsets(words)
    lengths = np.diff(offsets)
    columns = [hash_values(words)]
    prefix_hashes = np.ones(len(words), np.uint64)
    for prefix_length in range(1, _PREFIX_BYTES.stop):
        prefix_hashes = mix64(
            prefix_hashes ^ data.take(offsets[:-1] + prefix_length - 1, mode="clip")
        )
        if prefix_length in _PREFIX_BYTES:
            columns.append(
                np.where(
                    lengths >= prefix_length, prefix_hashes, np.uint64(_NO_FEATURE)
                )
            )
    return np.stack(columns, axis=1).view(np.int64)


def _distinct_pairs(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each key with the non-negative values in its row, then sort and deduplicate."""
    packed = np.sort((keys[:, None] << 32 | values)[values >= 0])
    packed = packed[np.diff(packed, prepend=-1) > 0]
    return packed >> 32, packed & 0xFFFFFFFF


def _select_features(labelled_docs: DataFrame, config: TrainingConfig) -> np.ndarray:
    """Return the sorted hashes of features significantly more frequent in toxic documents."""
    n_toxic, n_clean = labelled_docs.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    if not n_toxic or not n_clean:
        return np.zeros(0, np.int64)

    def count_features(batch: pa.RecordBatch) -> list:
        features, text_indices, feature_indices = _SentenceBatch(
            batch["text"]
        ).features_by_text()
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_indices]
        counts = [
            np.bincount(feature_indices[mask], minlength=len(features))
            for mask in (is_toxic, ~is_toxic)
        ]
        return [features, *counts]

    partial_counts = map_text_batches(
        labelled_docs, count_features, "feature long, toxic long, clean long"
    )
    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    g_statistic = 2 * (
        _log_likelihood(toxic_count, n_toxic)
        + _log_likelihood(clean_count, n_clean)
        - _log_likelihood(toxic_count + clean_count, n_toxic + n_clean)
    )
    selected = (
        partial_counts.groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(toxic_count / n_toxic >= config.min_lift * clean_count / n_clean)
        .filter(g_statistic >= config.min_evidence)
        .orderBy(g_statistic.desc(), "feature")
        .limit(config.max_features)
    )
    return np.sort(selected.toArrow()["feature"].to_numpy())


def _log_likelihood(successes: Column, trials: int) -> Column:
    """Return the Bernoulli log-likelihood of ``successes`` in ``trials`` at the observed rate."""
    return sum(
        F.zeroifnull(count * F.log(count / trials))
        for count in (successes, trials - successes)
    )


def _collect_training_bags(
    labelled_docs: DataFrame, features: np.ndarray, max_hits: int
) -> pa.Table:
    """Collect each document's label, sentence count and (sentence, feature) index pairs."""

    def build_bags(batch: pa.RecordBatch) -> list:
        sentences = _SentenceBatch(batch["text"])
        hit_sentences, hit_features = sentences.hits(features)
        hit_offsets = np.searchsorted(hit_sentences, sentences.bounds)
        local_indices = (
            hit_sentences - sentences.bounds[sentences.owners[hit_sentences]]
        )
        hit_lists = [
            list_array(indices, hit_offsets)
            for indices in (local_indices, hit_features)
        ]
        return [batch["doc_id"], batch["toxic"], np.diff(sentences.bounds), *hit_lists]

    schema = "doc_id long, toxic boolean, size long, sentences array<long>, features array<long>"
    bags = materialize(
        map_text_batches(labelled_docs, build_bags, schema).filter("size > 0")
    )
    total_hits = bags.agg(F.sum(F.size("features"))).first()[0]
    sampled_bags = bags.filter(
        F.pmod(F.xxhash64("doc_id", "size"), total_hits) < max_hits
    )
    return sampled_bags.toArrow().sort_by("doc_id")


def _fit_noisy_or(
    features: np.ndarray, bags: pa.Table, config: TrainingConfig
) -> SentenceModel:
    """Maximize the regularized noisy-OR likelihood with Adam, keeping weights non-negative."""
    is_toxic = bags["toxic"].to_numpy()
    sentence_counts = bags["size"].to_numpy()
    hit_bags, _ = parent_and_local_indices(
        pc.list_value_length(bags["features"]).to_numpy()
    )
    hit_features = pc.list_flatten(bags["features"]).to_numpy()
    # Only sentences with features are indexed. The logit of every other sentence is the bias.
    sentence_keys = hit_bags << 32 | pc.list_flatten(bags["sentences"]).to_numpy()
    sentence_keys, hit_sentences = np.unique(sentence_keys, return_inverse=True)
    bag_indices = sentence_keys >> 32
    featureless_counts = sentence_counts - np.bincount(bag_indices, minlength=len(bags))

    def compute_gradient(weights: np.ndarray, bias: float) -> np.ndarray:
        logits = bias + np.bincount(
            hit_sentences, weights[hit_features], len(sentence_keys)
        )
        hazards = np.bincount(bag_indices, np.logaddexp(0, logits), len(bags))
        hazards = hazards + featureless_counts * np.logaddexp(0, bias)
        grad_hazards = np.where(
            is_toxic, -1 / np.expm1(np.clip(hazards, 1e-12, 50)), 1.0
        )
        grad_logits = grad_hazards[bag_indices] * _sigmoid(logits)
        grad_weights = np.bincount(
            hit_features, grad_logits[hit_sentences], len(features)
        )
        grad_bias = grad_logits.sum() + (
            grad_hazards * featureless_counts
        ).sum() * _sigmoid(bias)
        grad_penalty = config.penalty * np.append(weights, bias - _PRIOR_BIAS)
        return np.append(grad_weights, grad_bias) + grad_penalty

    # Each feature alone starts at probability 0.5; training shrinks those explained away by others.
    params = np.append(np.full(len(features), -_PRIOR_BIAS), _PRIOR_BIAS)
    first_moment, second_moment = np.zeros((2, len(params)))
    for step in range(config.steps):
        grad = compute_gradient(params[:-1], params[-1])
        first_moment = 0.8 * first_moment + 0.2 * grad
        second_moment = 0.9 * second_moment + 0.1 * grad**2
        params -= (
            0.3
            * (1 - step / config.steps)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return SentenceModel(features, params[:-1], float(params[-1]))


def _sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
