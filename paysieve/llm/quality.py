"""Quality filtering by weak supervision, using built-in Spark functions.

Requiring a text to pass every rule discards good text whenever one rule gives a false positive.
Instead, each rule votes "good", votes "bad" or abstains. Rule accuracies are estimated solely from
agreement between rules, by expectation-maximisation (Dawid and Skene, 1979). Each text is scored
by the posterior probability that it is good given all votes. No labels are needed.

The texts are read once. Fitting only needs the count of each vote pattern, and there are at most
``3 ** n_rules`` patterns regardless of corpus size.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm.arrays import let, array_sum, window_hash, window_starts
from paysieve.llm.corpus import read_table, stored, select_texts

GOOD, ABSTAIN, BAD = 1, 0, -1
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_RULES = 12

# Ratios computed over fewer words than this are too noisy to vote on.
_MIN_WORDS_TO_VOTE = 20
_REPEAT_WINDOW = 3

# Priors, each with this pseudo-count of documents. They assume that most texts are good, and that a
# rule rarely rejects a good text but detects only one of several kinds of bad text.
_PRIOR_DOCUMENTS = 4
_PRIOR_GOOD_SHARE = 0.7
_PRIOR_RIGHT_ON_GOOD = 0.98
_PRIOR_RIGHT_ON_BAD = 0.3


class QualityRule(NamedTuple):
    """A labelling rule based on ``measure``, a SQL expression over the text statistics.

    Votes "good" within ``typical`` and "bad" outside ``tolerable``. Abstains otherwise or on null.
    """

    name: str
    measure: str
    typical: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        value = F.when(F.col("n_words") >= _MIN_WORDS_TO_VOTE, F.expr(self.measure))
        is_good = value.between(*self.typical)
        is_bad = ~value.between(*self.tolerable)
        return F.when(is_good, GOOD).when(is_bad, BAD).otherwise(ABSTAIN)


RULES = (
    QualityRule("symbols", "n_symbols / n_words", (0, 0.02), (0, 0.1)),
    QualityRule("letters", "1 - n_non_letters / word_chars", (0.9, 1), (0.86, 1)),
    QualityRule("real_words", "1 - n_letterless_words / n_words", (0.95, 1), (0.8, 1)),
    QualityRule("capitals", "n_capitals / word_chars", (0.005, 0.08), (0, 0.2)),
    QualityRule("exclamations", "n_exclamations / n_words", (0, 0.03), (0, 0.2)),
    QualityRule("word_length", "word_chars / n_words", (4, 8), (3, 12)),
    QualityRule("function_words", "n_short_words / n_words", (0.15, 0.7), (0.08, 0.85)),
    QualityRule("sentence_length", "n_words / (n_stops + 1)", (5, 40), (3, 80)),
    QualityRule("finished_lines", "n_finished_lines / n_lines", (0.7, 1), (0.3, 1)),
    QualityRule(
        "vocabulary", "n_distinct_words / sqrt(n_words)", (5, math.inf), (3.5, math.inf)
    ),
    QualityRule("repeated_phrases", "n_repeat_words / n_words", (0, 0.15), (0, 0.4)),
    QualityRule("repeated_lines", "n_dup_lines / n_lines", (0, 0.1), (0, 0.3)),
)


class LabelModel(NamedTuple):
    """The proportion of good texts, and each rule's accuracy on good and on bad texts."""

    good_share: float
    right_on_good: Sequence[float]
    right_on_bad: Sequence[float]

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a text is good, given its array of votes."""
        log_odds = F.lit(self._prior_log_odds())
        for rule_index, weights in enumerate(self._weights()):
            penalty = F.when(votes[rule_index] == BAD, weights[BAD]).otherwise(0.0)
            log_odds += F.when(votes[rule_index] == GOOD, weights[GOOD]).otherwise(
                penalty
            )
        return 1 / (1 + F.exp(-log_odds))

    def probabilities(self, patterns: Sequence[Sequence[int]]) -> list[float]:
        """Compute ``probability`` in plain Python for each vote pattern."""
        prior = self._prior_log_odds()
        weights = self._weights()
        evidence = (sum(map(dict.get, weights, votes)) for votes in patterns)
        return [1 / (1 + math.exp(-prior - log_odds)) for log_odds in evidence]

    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _weights(self) -> list[dict[int, float]]:
        """Return each rule's log-odds weight per vote. Rules no better than chance get zero."""
        return [
            {
                GOOD: max(math.log(sensitivity / (1 - specificity)), 0.0),
                ABSTAIN: 0.0,
                BAD: min(math.log((1 - sensitivity) / specificity), 0.0),
            }
            for sensitivity, specificity in zip(
                self.right_on_good, self.right_on_bad, strict=True
            )
        ]


def evaluate_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return each row's ``text_statistics``, a ``kept`` flag and the reasons for that decision.

    ``base_failed`` flags texts that are too short or too repetitive, including null and empty ones;
    these are never kept. Other texts are kept if their ``quality`` is at least ``min_probability``.
    ``objections`` lists the rules that voted "bad". Duplicate rows each count towards the fit.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(
            f"give 1 to {MAX_RULES} rules, which bounds the patterns of votes"
        )
    stats_df = stored(text_statistics(docs))
    votes_df = stats_df.withColumn("votes", F.array(*[rule.vote() for rule in rules]))
    pattern_counts = {
        tuple(votes): n for votes, n in votes_df.groupBy("votes").count().collect()
    }
    quality = fit_label_model(pattern_counts, len(rules)).probability(F.col("votes"))

    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    base_failed = (n_words < MIN_WORDS) | is_repetitive
    failed_rules = [
        F.when(F.col("votes")[i] == BAD, rule.name) for i, rule in enumerate(rules)
    ]
    return votes_df.select(
        *stats_df.columns,
        base_failed.alias("base_failed"),
        (~base_failed & (quality >= min_probability)).alias("kept"),
        quality.alias("quality"),
        F.concat_ws(",", *failed_rules).alias("objections"),
    )


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int, max_steps: int = 200
) -> LabelModel:
    """Fit the label model by expectation-maximisation, until convergence or ``max_steps``.

    Posteriors are initialised so that each "bad" vote halves the probability that a text is good.
    """
    patterns = sorted(pattern_counts)
    counts = [pattern_counts[votes] for votes in patterns]

    def smooth_rate(successes: float, trials: float, prior: float) -> float:
        return (successes + _PRIOR_DOCUMENTS * prior) / (trials + _PRIOR_DOCUMENTS)

    def estimate_accuracies(
        weights: list[float], label: int, prior: float
    ) -> list[float]:
        tallies = [dict.fromkeys((GOOD, ABSTAIN, BAD), 0.0) for _ in range(n_rules)]
        for votes, weight in zip(patterns, weights, strict=True):
            for tally, vote in zip(tallies, votes, strict=True):
                tally[vote] += weight
        return [
            smooth_rate(tally[label], tally[GOOD] + tally[BAD], prior)
            for tally in tallies
        ]

    posteriors = [0.5 ** votes.count(BAD) for votes in patterns]
    for _ in range(max_steps):
        good_counts = [count * p for count, p in zip(counts, posteriors, strict=True)]
        bad_counts = [
            count - n_good for count, n_good in zip(counts, good_counts, strict=True)
        ]
        model = LabelModel(
            smooth_rate(sum(good_counts), sum(counts), _PRIOR_GOOD_SHARE),
            estimate_accuracies(good_counts, GOOD, _PRIOR_RIGHT_ON_GOOD),
            estimate_accuracies(bad_counts, BAD, _PRIOR_RIGHT_ON_BAD),
        )
        prev_posteriors, posteriors = posteriors, model.probabilities(patterns)
        if math.dist(prev_posteriors, posteriors) < 1e-6:
            break
    return model


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the counts used by the rules. Blank lines are ignored."""
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words, F.col("lots")),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_short_words": count_matches(r"\x20\p{Ll}{1,3}+(?![^\s.,;:])"),
        "n_letterless_words": count_matches(r"\x20[^\p{L}\s]++(?!\S)"),
        "n_non_letters": count_matches(r"[^\p{L}\s\p{M}]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_exclamations": F.octet_length(text)
        - F.octet_length(F.replace(text, F.lit("!"))),
        "n_stops": count_matches(r"[.!?](?!\S)"),
        "n_finished_lines": count_matches(r"""[.!?"”][\x20\t\r]*+(?![^\n])"""),
    }
    tokenized = (
        select_texts(docs)
        .withColumns(
            {
                "words": F.array_remove(F.split(text, r"\s"), ""),
                "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")),
            }
        )
        .withColumn("lots", _sorted_window_keys(words))
    )
    return tokenized.select(
        "doc_id", *[n.cast("long").alias(name) for name, n in counts.items()]
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which documents are suitable for training and why the others were rejected."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    result_cols = ["base_failed", "kept", "quality", "objections"]
    return evaluate_quality(read_table(spark, data_dir)).select(
        "doc_id", *count_cols, *result_cols
    )


def _sorted_window_keys(words: Column) -> Column:
    """Return sorted window keys: 32 hash bits in the high half, the start index in the low half.

    Packed integers sort much faster than structs.
    """

    def pack_key(_: Column, start: Column) -> Column:
        return F.shiftleft(window_hash(words, start, _REPEAT_WINDOW), 32).bitwiseOR(
            start
        )

    return F.sort_array(F.transform(window_starts(words, _REPEAT_WINDOW), pack_key))


def _count_repeated_words(words: Column, keys: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    Only the few windows whose 32-bit hash matches an adjacent key's are re-sorted by full hash.
    """

    def is_candidate(key: Column, i: Column) -> Column:
        diffs = [
            F.shiftrightunsigned(key.bitwiseXOR(F.get(keys, i + step)), 32)
            for step in (-1, 1)
        ]
        return F.least(*diffs) == 0

    def rehash_window(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        digest = window_hash(words, start, _REPEAT_WINDOW)
        return F.struct(digest.alias("hash"), start.alias("start"))

    def find_duplicates(windows: Column) -> Column:
        return F.filter(
            windows,
            lambda window, i: (window["hash"] == F.get(windows, i - 1)["hash"])
            | (window["hash"] == F.get(windows, i + 1)["hash"]),
        )

    def count_covered_words(starts: Column) -> Column:
        def count_non_overlapping_words(start: Column, i: Column) -> Column:
            return F.least(F.get(starts, i + 1) - start, F.lit(_REPEAT_WINDOW))

        return array_sum(F.transform(starts, count_non_overlapping_words))

    windows = F.sort_array(F.transform(F.filter(keys, is_candidate), rehash_window))
    return let(
        F.sort_array(let(windows, find_duplicates)["start"]), count_covered_words
    )
