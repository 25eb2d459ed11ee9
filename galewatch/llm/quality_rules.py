"""Rule-based quality filtering with weak supervision, using only built-in Spark functions.

Each rule votes good, votes bad or abstains. Spark counts how often each combination of votes occurs, and
expectation-maximisation on those counts estimates each rule's vote probabilities for good and bad texts
(Dawid and Skene, 1979). Texts are filtered on their posterior, so a single unreliable rule cannot drop one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galewatch.llm.frames import WHITE_SPACE, split_words
from galewatch.session import materialize

BAD, ABSTAIN, GOOD = range(3)
POSITION_MASK = (1 << 31) - 1
# Pseudo-counts for each rule's votes on bad and on good texts. They prevent label switching
# between the two classes and stabilise the estimates for rules that rarely fire.
VOTE_PRIORS = ((6.0, 6.0, 8.0), (0.1, 4.0, 15.9))
MAX_RULES = 12


@dataclass(frozen=True)
class Rule:
    """A labelling function on ``measure / per``: good up to ``good_to``, bad above ``bad_over``, else abstain."""

    name: str
    measure: str
    per: str
    good_to: float
    bad_over: float

    def vote(self) -> Column:
        ratio = F.try_divide(self.measure, self.per)
        return (
            F.when(ratio > self.bad_over, BAD)
            .when(ratio <= self.good_to, GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "n_symbols", "n_words", 0.05, 0.25),
    Rule("capitals", "n_capitals", "word_chars", 0.1, 0.3),
    Rule("exclamations", "n_exclamations", "n_words", 0.05, 0.25),
    Rule("non_letters", "n_non_letters", "word_chars", 0.08, 0.16),
    Rule("long_words", "word_chars", "n_words", 9.0, 14.0),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.1, 0.4),
    Rule("repeated_phrases", "n_repeat_words", "n_words", 0.15, 0.4),
)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Referenced inside a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _filter_duplicate_keys(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep only the elements of a sorted array whose key equals that of an adjacent element."""

    def has_duplicate_key(items: Column) -> Callable[[Column, Column], Column]:
        return lambda item, i: (key(item) == key(F.get(items, i - 1))) | (
            key(item) == key(F.get(items, i + 1))
        )

    return _evaluate_once(
        sorted_array, lambda items: F.filter(items, has_duplicate_key(items))
    )


def _repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Candidates are found cheaply by sorting longs that hold the trigram hash in the high bits and its position in
    the low bits. Only those are then sorted and compared as text, so hash collisions do not affect the count.
    """

    def get_trigram(position: Column) -> list[Column]:
        return [F.get(words, position + offset) for offset in range(3)]

    def pack_key(position: Column) -> Column:
        return (
            F.xxhash64(*get_trigram(position))
            .bitwiseAND(~POSITION_MASK)
            .bitwiseOR(position)
        )

    def resolve_key(key: Column) -> Column:
        position = key.bitwiseAND(POSITION_MASK).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(position)).alias("text"),
            position.alias("place"),
        )

    def count_covered_words(positions: Column) -> Column:
        increments = F.transform(
            positions,
            lambda position, i: F.least(F.lit(3), position - F.get(positions, i - 1)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    keys = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3), pack_key))
    candidates = F.sort_array(
        F.transform(
            _filter_duplicate_keys(keys, lambda key: F.shiftright(key, 31)), resolve_key
        )
    )
    positions = F.sort_array(
        F.transform(
            _filter_duplicate_keys(candidates, lambda x: x["text"]),
            lambda x: x["place"],
        )
    )
    return F.when(
        F.size(words) > 3, _evaluate_once(positions, count_covered_words)
    ).otherwise(0)


def measures(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the text statistics that the rules vote on. All counts are zero for a null text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    # Strip lowercase ASCII letters and whitespace once, so the character counts scan a much shorter string.
    stripped_text = F.regexp_replace(text, rf"[a-z{WHITE_SPACE}]+", "")
    parsed_df = docs.select(
        "doc_id",
        split_words(text).alias("words"),
        lines.alias("lines"),
        stripped_text.alias("marks"),
    )

    def count_chars(char_class: str) -> Column:
        return F.regexp_count("marks", F.lit(f"[{char_class}]"))

    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeated_trigram_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_exclamations": count_chars("!"),
        "n_non_letters": count_chars(r"^\p{L}\p{M}"),
    }
    return parsed_df.select(
        "doc_id", *(count.cast("long").alias(name) for name, count in counts.items())
    )


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good text, and each rule's vote probabilities given a bad or a good text."""

    good_share: float
    chances: tuple[tuple[tuple[float, ...], tuple[float, ...]], ...]

    @property
    def prior_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def evidence(self, rule_idx: int, vote: int) -> float:
        given_bad, given_good = self.chances[rule_idx]
        return math.log(given_good[vote] / given_bad[vote])

    def accuracy(self, rule_idx: int) -> float:
        """Return the rule's estimated accuracy, excluding abstentions."""
        given_bad, given_good = self.chances[rule_idx]
        p_correct = (
            self.good_share * given_good[GOOD] + (1 - self.good_share) * given_bad[BAD]
        )
        return p_correct / (
            p_correct
            + self.good_share * given_good[BAD]
            + (1 - self.good_share) * given_bad[GOOD]
        )


def fit_label_model(
    counts: Mapping[tuple[int, ...], int], rules: int, max_iter: int = 200
) -> LabelModel:
    """Fit the label model by expectation-maximisation, given the number of texts with each combination of votes."""
    posteriors = {votes: 0.1 ** votes.count(BAD) for votes in counts}
    for _ in range(max_iter):
        expected_counts = [[list(prior) for prior in VOTE_PRIORS] for _ in range(rules)]
        for votes, count in counts.items():
            for (bad_counts, good_counts), vote in zip(expected_counts, votes):
                bad_counts[vote] += count * (1 - posteriors[votes])
                good_counts[vote] += count * posteriors[votes]
        good_prior = (
            sum(counts[votes] * posteriors[votes] for votes in counts) + 9
        ) / (sum(counts.values()) + 10)
        vote_probs = tuple(
            tuple(
                tuple(n / sum(class_counts) for n in class_counts)
                for class_counts in rule_counts
            )
            for rule_counts in expected_counts
        )
        model = LabelModel(good_prior, vote_probs)
        log_odds = {
            votes: model.prior_odds + sum(map(model.evidence, range(rules), votes))
            for votes in counts
        }
        previous, posteriors = posteriors, {
            votes: (1 + math.tanh(log_odds[votes] / 2)) / 2 for votes in counts
        }
        if all(abs(posteriors[votes] - previous[votes]) < 1e-6 for votes in counts):
            break
    return model


def apply_quality_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> tuple[DataFrame, LabelModel]:
    """Return each row's `measures` with ``base_failed``, ``p_good`` and ``kept``, along with the fitted model.

    A text fails the base check if it has fewer than 50 words (including null and empty texts), or if over half
    of its words are in repeated trigrams. Any other text is kept if its posterior is at least ``threshold``.
    Every row contributes to the fit and is scored, regardless of its id. Other columns are ignored, and empty
    input produces empty output.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(
            f"at most {MAX_RULES} rules, since each combination of their votes is counted"
        )
    measures_df = materialize(measures(docs))
    vote_counts = (
        measures_df.groupBy(F.array(*(rule.vote() for rule in rules))).count().collect()
    )
    model = fit_label_model(
        {tuple(votes): count for votes, count in sorted(vote_counts)}, len(rules)
    )

    log_odds = F.lit(model.prior_odds)
    for rule_idx, rule in enumerate(rules):
        log_odds += F.get(
            F.lit([model.evidence(rule_idx, vote) for vote in (BAD, ABSTAIN, GOOD)]),
            rule.vote(),
        )
    base_failed = (F.col("n_words") < 50) | (
        100 * F.col("n_repeat_words") > 50 * F.col("n_words")
    )
    scored_df = measures_df.withColumns(
        {"base_failed": base_failed, "p_good": (1 + F.tanh(log_odds / 2)) / 2}
    )
    return (
        scored_df.withColumn(
            "kept", ~F.col("base_failed") & (F.col("p_good") >= threshold)
        ),
        model,
    )
