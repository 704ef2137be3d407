"""Quality filtering by weak supervision.

Each rule accepts a document, rejects it or abstains. No labels are needed: expectation-maximisation
uses rule agreement across the corpus to estimate each rule's accuracy on good and bad documents
(Dawid and Skene, 1979). Documents are filtered on their posterior probability of being good, so a
single unreliable rule cannot drop a document, as it could if every rule had to pass.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replenish.llm.batches import apply_text_udf
from replenish.llm.columns import unique_column_name
from replenish.sources.folders import materialize

ACCEPT, ABSTAIN, REJECT = 1, 0, -1
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30
# Distinct vote patterns are collected to the driver, and there can be up to 3 ** MAX_RULES.
MAX_RULES = 13

COUNT_FIELDS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words n_lines n_open_lines n_letters "
    "n_capitals n_digits n_punctuation n_symbol_runs n_bare_words n_stop_words n_stutters"
).split()

# The most common stop words in English, German, French, Spanish, Italian, Portuguese and Dutch.
_STOP_WORDS = frozenset(
    b"""the of and to a in is that it for with was as be on are this by from
    der die das und den von zu mit ist des nicht ein eine auf im
    le la les de et un une du est que qui pour dans par sur
    el los las del y en por con para se una no
    il di che e per non o do da os em um het van een op dat""".split()
)
_SPACE, _SYMBOLS, _DIGITS = b" \t\n\v\f\r", b"#*$%&|<>", b"0123456789"
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_SENTENCE_ENDS = tuple(mark.encode() for mark in ".!?:\"')”»。！？")
_SYMBOL_RUN = re.compile(rb"[!?#*$%&|<>=_~][!?#*$%&|<>=_~]+")

# Priors for rule accuracy on good and bad documents and for the fraction of good documents, plus
# their weight as a pseudo-count of documents. They also determine which latent class is "good".
_PRIOR_ON_GOOD = 0.97
_PRIOR_ON_BAD = 0.35
_PRIOR_GOOD = 0.85
_PRIOR_WEIGHT = 20.0


@dataclass(frozen=True)
class QualityRule:
    """A labelling function that thresholds ``flaw``. Abstains between the thresholds or on null."""

    name: str
    flaw: Callable[[Column], Column]
    accept_below: float
    reject_above: float

    def vote(self, counts: Column) -> Column:
        metric = self.flaw(counts)
        vote_expr = F.when(metric < self.accept_below, ACCEPT).when(
            metric > self.reject_above, REJECT
        )
        return vote_expr.otherwise(ABSTAIN).cast("byte")


def count_ratio(numerator: str, denominator: str) -> Callable[[Column], Column]:
    """Return a function that computes the ratio of two ``COUNT_FIELDS`` for a document."""
    return lambda counts: F.try_divide(counts[numerator], counts[denominator])


def _restrict_to_latin(
    metric_fn: Callable[[Column], Column],
) -> Callable[[Column], Column]:
    def metric_or_null(counts: Column) -> Column:
        n_script_chars = (
            counts["word_chars"] - counts["n_punctuation"] - counts["n_digits"]
        )
        return F.when(2 * counts["n_letters"] >= n_script_chars, metric_fn(counts))

    return metric_or_null


RULES = (
    QualityRule("symbols", count_ratio("n_symbols", "n_words"), 0.1, 0.25),
    QualityRule("symbol runs", count_ratio("n_symbol_runs", "n_words"), 0.03, 0.15),
    QualityRule("punctuation", count_ratio("n_punctuation", "word_chars"), 0.1, 0.2),
    QualityRule(
        "words without letters or digits",
        count_ratio("n_bare_words", "n_words"),
        0.1,
        0.25,
    ),
    QualityRule("digits", count_ratio("n_digits", "word_chars"), 0.15, 0.45),
    QualityRule(
        "capitals", _restrict_to_latin(count_ratio("n_capitals", "n_letters")), 0.2, 0.5
    ),
    QualityRule(
        "long words", _restrict_to_latin(count_ratio("word_chars", "n_words")), 10, 15
    ),
    QualityRule(
        "few stop words",
        _restrict_to_latin(lambda c: 1 - count_ratio("n_stop_words", "n_words")(c)),
        0.9,
        0.97,
    ),
    QualityRule("unfinished lines", count_ratio("n_open_lines", "n_lines"), 0.5, 0.9),
    QualityRule("repeated lines", count_ratio("n_dup_lines", "n_lines"), 0.2, 0.5),
    QualityRule(
        "repeated passages", count_ratio("n_repeat_words", "n_words"), 0.15, 0.3
    ),
    QualityRule("stutter", count_ratio("n_stutters", "n_words"), 0.1, 0.25),
)


@dataclass(frozen=True)
class LabelModel:
    """The estimated fraction of good documents and each rule's per-class accuracy."""

    rules: tuple[QualityRule, ...]
    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def probability(self, counts: Column) -> Column:
        """Return the posterior probability that a document is good, given its ``COUNT_FIELDS``."""
        good_accuracy = np.array(self.accuracy_on_good)
        bad_accuracy = np.array(self.accuracy_on_bad)
        prior, accept_weights, reject_weights = _log_odds(
            self.good_share, good_accuracy, bad_accuracy
        )
        log_odds = F.lit(float(prior))
        for rule, accept_weight, reject_weight in zip(
            self.rules, accept_weights.tolist(), reject_weights.tolist()
        ):
            log_odds += F.get(
                F.lit([reject_weight, 0.0, accept_weight]), rule.vote(counts) - REJECT
            )
        return 1 / (1 + F.exp(-log_odds))


def quality_report(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``COUNT_FIELDS``, ``base_failed``, ``quality_probability`` and ``kept``.

    A document fails regardless of rule votes if it has fewer than ``MIN_WORDS`` words or more than
    ``MAX_REPEAT_PERCENT`` of its words are in repeated 8-grams. Null or empty text has zero counts
    and also fails. Each text is read once, in full. The ``min_probability`` threshold is inclusive.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input produces
    an empty result.
    """
    counts_df = materialize(
        docs.select("doc_id", _counts(docs).alias("counts")), "text-counts"
    )
    counts = F.col("counts")
    probability = fit_label_model(counts_df, counts, rules).probability(counts)
    return counts_df.select(
        "doc_id",
        "counts.*",
        _fails_base_checks(counts).alias("base_failed"),
        probability.alias("quality_probability"),
    ).withColumn(
        "kept",
        ~F.col("base_failed") & (F.col("quality_probability") >= min_probability),
    )


def filter_by_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that ``quality_report`` marks as kept, with all their columns.

    Counts are computed twice, to fit and to filter, which is cheaper than shuffling the text.
    """
    temp_col = unique_column_name(docs, "counts")
    counts_df = docs.withColumn(temp_col, _counts(docs))
    counts = F.col(temp_col)
    probability = fit_label_model(counts_df, counts, rules).probability(counts)
    return counts_df.filter(
        ~_fails_base_checks(counts) & (probability >= min_probability)
    ).drop(temp_col)


def fit_label_model(
    counts_df: DataFrame, counts: Column, rules: Sequence[QualityRule]
) -> LabelModel:
    """Estimate rule accuracies from all rows, falling back to the priors for empty input."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give 1 to {MAX_RULES} rules")
    vote_cols = [rule.vote(counts).alias(f"vote_{i}") for i, rule in enumerate(rules)]
    *votes, pattern_counts = (
        c.to_numpy() for c in counts_df.groupBy(vote_cols).count().toArrow().columns
    )
    order = np.lexsort(votes)
    votes = np.column_stack(votes)[order]
    pattern_counts = pattern_counts[order]
    accepted = (votes == ACCEPT).astype(float)
    rejected = (votes == REJECT).astype(float)

    def smoothed_rate(successes, trials, prior):
        return (successes + _PRIOR_WEIGHT * prior) / (trials + _PRIOR_WEIGHT)

    good_share = _PRIOR_GOOD
    good_accuracy = np.full(len(rules), _PRIOR_ON_GOOD)
    bad_accuracy = np.full(len(rules), _PRIOR_ON_BAD)
    posterior = np.full(len(pattern_counts), np.inf)
    voted = accepted + rejected
    for _ in range(1000):
        prior, accept_weights, reject_weights = _log_odds(
            good_share, good_accuracy, bad_accuracy
        )
        log_odds = prior + accepted @ accept_weights + rejected @ reject_weights
        prev_posterior = posterior
        posterior = 1 / (1 + np.exp(-log_odds))
        if np.allclose(posterior, prev_posterior, rtol=0, atol=1e-8):
            break
        good_counts = pattern_counts * posterior
        bad_counts = pattern_counts * (1 - posterior)
        good_share = smoothed_rate(good_counts.sum(), pattern_counts.sum(), _PRIOR_GOOD)
        good_accuracy = smoothed_rate(
            good_counts @ accepted, good_counts @ voted, _PRIOR_ON_GOOD
        )
        # Clamp at chance level, so a rule can be uninformative but its vote is never inverted.
        bad_accuracy = np.maximum(
            smoothed_rate(bad_counts @ rejected, bad_counts @ voted, _PRIOR_ON_BAD),
            1 - good_accuracy,
        )
    accuracies = tuple(good_accuracy.tolist()), tuple(bad_accuracy.tolist())
    return LabelModel(tuple(rules), float(good_share), *accuracies)


def count_text(text: str) -> tuple[int, ...]:
    """Compute ``COUNT_FIELDS`` for a text. Only ASCII whitespace and letters count as such."""
    data = text.encode()
    words = data.split()
    normalized_words = data.translate(None, _PUNCTUATION).lower().split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    word_ids = np.fromiter(map({}.setdefault, words, count()), np.int64, len(words))

    def count_chars(characters: bytes) -> int:
        return len(data) - len(data.translate(None, characters))

    counts = {
        "n_words": len(words),
        "word_chars": len(text) - count_chars(_SPACE),
        "n_symbols": count_chars(_SYMBOLS),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_words(word_ids),
        "n_lines": len(lines),
        "n_open_lines": sum(
            not line.rstrip().endswith(_SENTENCE_ENDS) for line in lines
        ),
        "n_letters": count_chars(_CAPITALS + _CAPITALS.lower()),
        "n_capitals": count_chars(_CAPITALS),
        "n_digits": count_chars(_DIGITS),
        "n_punctuation": count_chars(_PUNCTUATION),
        "n_symbol_runs": len(_SYMBOL_RUN.findall(data)),
        "n_bare_words": len(words) - len(normalized_words),
        "n_stop_words": sum(map(_STOP_WORDS.__contains__, normalized_words)),
        "n_stutters": int(np.count_nonzero(word_ids[1:] == word_ids[:-1])),
    }
    return tuple(counts[name] for name in COUNT_FIELDS)


def _count_repeated_words(ids: np.ndarray) -> int:
    """Count the words covered by a repeated 8-gram, assigning n-gram ids by prefix doubling."""
    n_words = len(ids)
    for offset in (1, 2, 4):
        pairs = ids[:-offset] * n_words + ids[offset:]
        distinct_pairs, ids = np.unique(pairs, return_inverse=True)
        if len(distinct_pairs) == len(pairs):
            return 0
    is_repeated = np.bincount(ids)[ids] > 1
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(8))))


def _counts(docs: DataFrame) -> Column:
    return apply_text_udf(
        docs.sparkSession, count_text, ", ".join(f"{n} long" for n in COUNT_FIELDS)
    )


def _fails_base_checks(counts: Column) -> Column:
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    return (counts["n_words"] < MIN_WORDS) | is_repetitive


def _log_odds(
    good_share: float, good_accuracy: np.ndarray, bad_accuracy: np.ndarray
) -> tuple:
    """Return the prior log odds of "good" and each rule's accept/reject log-likelihood ratios."""
    prior = np.log(good_share / (1 - good_share))
    return (
        prior,
        np.log(good_accuracy / (1 - bad_accuracy)),
        np.log((1 - good_accuracy) / bad_accuracy),
    )
