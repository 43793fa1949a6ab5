"""Weakly supervised quality filtering, implemented with built-in Spark functions.

Requiring a document to pass every heuristic lets the least accurate heuristic decide. Instead, each
rule votes good or bad, or abstains. Expectation maximisation (EM) estimates each rule's vote
distribution on good and bad documents from the agreement between rules, without labels (Dawid and
Skene, 1979). A document's quality score is the posterior probability that it is good.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    exp,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lakehaul.llm.frames import unique_column_prefix, with_struct_fields

BAD, ABSTAIN, GOOD = VOTES = (0, 1, 2)
QUALITY_THRESHOLD = 0.5
REPEAT_WINDOW = 8
# The model is fitted on counts per vote combination; this limit allows about half a million combinations.
MAX_RULES = 12

_WHITE_SPACE = r"\x20\x09-\x0D"
# Prior probabilities that a rule votes incorrectly, abstains, or votes correctly.
_PRIOR_SHARES = (0.05, 0.45, 0.5)
_PRIOR_DOCUMENTS = 10
_CONVERGENCE_TOLERANCE = 1e-7


class Rule(NamedTuple):
    """A labelling rule with SQL conditions on :func:`add_quality_signals` columns. ``bad_if`` takes precedence."""

    name: str
    bad_if: str
    good_if: str = "false"


RULES = (
    Rule("length", "n_words < 20"),
    Rule("word_length", "word_chars < 3 * n_words OR word_chars > 10 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words", "50 * n_symbols < n_words"),
    Rule(
        "plain_words",
        "10 * n_plain_words <= 7 * n_words",
        "10 * n_plain_words >= 8 * n_words",
    ),
    Rule("capitals", "5 * n_capital_words > n_words"),
    Rule(
        "sentences",
        "n_words > 200 * (n_sentences + 1) OR 3 * (n_sentences - 5) > n_words",
    ),
    Rule("repeated_lines", "10 * n_dup_lines > 3 * n_lines"),
    Rule("repeated_passages", "10 * n_repeat_words > 3 * n_words"),
    Rule("vocabulary", "n_distinct_words < 2 * sqrt(n_words) - 2"),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each rule's vote probabilities on good and bad documents."""

    rules: Sequence[Rule]
    good_share: float
    on_good: Sequence[Sequence[float]]
    on_bad: Sequence[Sequence[float]]

    def accuracies(self) -> dict[str, float]:
        """Return the estimated accuracy of each rule, excluding abstentions."""
        p_good = self.good_share
        p_bad = 1 - self.good_share
        accuracies = {}
        for rule, on_good, on_bad in zip(self.rules, self.on_good, self.on_bad):
            correct = p_good * on_good[GOOD] + p_bad * on_bad[BAD]
            incorrect = p_good * on_good[BAD] + p_bad * on_bad[GOOD]
            accuracies[rule.name] = correct / (correct + incorrect)
        return accuracies

    def log_odds(self) -> tuple[float, list[list[float]]]:
        """Return the prior log odds that a document is good and the log-likelihood ratio per rule and vote."""
        log_ratios = [
            [math.log(on_good[vote] / on_bad[vote]) for vote in VOTES]
            for on_good, on_bad in zip(self.on_good, self.on_bad)
        ]
        return math.log(self.good_share / (1 - self.good_share)), log_ratios


def add_quality_signals(docs: DataFrame) -> DataFrame:
    """Add quality signal columns computed from ``text``, replacing existing columns with the same names.

    Words are split on ASCII whitespace and lines on line feeds.

    - ``n_words``, ``n_distinct_words`` and ``word_chars`` (total code points in words);
    - ``n_plain_words``: alphabetic words with at most a leading capital and ordinary punctuation;
    - ``n_capital_words``: all-uppercase words of two or more letters;
    - ``n_sentences``: words that end a sentence;
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``;
    - ``n_lines``: non-blank lines, and ``n_dup_lines``: those that duplicate an earlier line;
    - ``n_repeat_words``: words in any repeated 8-word window, including its first occurrence.

    All counts are 0 for null or empty text, and long texts are not truncated. Rows are processed
    independently, including duplicates. Other columns pass through, and empty input gives empty output.
    """
    prefix = unique_column_prefix(docs)
    words, non_plain_words, lines, hashes, windows, starts = temp_cols = [
        f"{prefix}{i}" for i in range(6)
    ]
    text = coalesce("text", lit(""))

    df = docs.withColumns(
        {
            words: array_remove(split(text, f"[{_WHITE_SPACE}]"), ""),
            lines: F.filter(
                split(text, "\n"), lambda line: line.rlike(f"[^{_WHITE_SPACE}]")
            ),
        }
    )
    plain_word_regex = r"""\A[("'¿¡«]?\p{L}[\p{Ll}\p{Lo}\p{M}'’-]*+[)"'»]?[.,;:!?]?\z"""
    df = df.withColumn(
        non_plain_words, F.filter(words, lambda word: ~word.rlike(plain_word_regex))
    )
    # Hashing rules out most texts cheaply. Compare the actual windows only in texts with a duplicate hash.
    df = _with_sliding_windows(
        df.withColumn(hashes, col(words)), hashes, lambda a, b: xxhash64(a, b)
    )
    has_duplicate_hash = size(array_distinct(hashes)) < size(hashes)
    df = df.withColumn(windows, when(has_duplicate_hash, col(words)).otherwise(array()))
    df = _with_sliding_windows(df, windows, lambda a, b: concat_ws(" ", a, b))
    df = _with_duplicate_window_starts(df, windows, starts)

    def count_covered_words(start: Column, next_start: Column) -> Column:
        return least(next_start - start, lit(REPEAT_WINDOW))

    counts = {
        "n_words": size(words),
        "n_distinct_words": size(array_distinct(words)),
        "word_chars": length(concat_ws("", words)),
        "n_plain_words": size(words) - size(non_plain_words),
        "n_capital_words": size(
            F.filter(
                non_plain_words, lambda word: word.rlike(r"\A\p{Lu}{2,}+\P{L}*+\z")
            )
        ),
        "n_sentences": regexp_count(text, lit(rf"[.!?](?![^{_WHITE_SPACE}])")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": aggregate(
            zip_with(starts, _drop_first(starts, 1), count_covered_words),
            lit(0),
            lambda acc, x: acc + x,
        ),
    }
    signals = struct(
        *[count.cast("bigint").alias(name) for name, count in counts.items()]
    )
    # explode() blocks predicate pushdown, which would inline every intermediate expression into later filters.
    return with_struct_fields(df, explode(array(signals))).drop(*temp_cols)


def fit_label_model(signals: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Fit the label model to the votes of all rows, including duplicates, by running EM to convergence.

    A weak prior that rules are mostly correct breaks the symmetry between the two classes.
    Empty input returns this prior.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give from 1 to {MAX_RULES} rules.")
    vote_counts = sorted(signals.groupBy(_build_votes_column(rules)).count().collect())
    model = _run_m_step(rules, [])
    while True:
        prior, log_ratios = model.log_odds()
        expected_counts = []
        for votes, count in vote_counts:
            log_odds = prior + sum(
                weights[vote] for weights, vote in zip(log_ratios, votes)
            )
            p_good = 0.5 + 0.5 * math.tanh(log_odds / 2)
            expected_counts.append((votes, count * p_good, count * (1 - p_good)))
        previous_model = model
        model = _run_m_step(rules, expected_counts)
        if (
            math.dist(_flatten_parameters(previous_model), _flatten_parameters(model))
            < _CONVERGENCE_TOLERANCE
        ):
            return model


def score_quality(
    signals: DataFrame, model: LabelModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add the rules' ``votes``, the posterior ``quality``, and ``kept`` (``quality >= threshold``).

    Existing columns with these names are replaced. A rule whose condition evaluates to null abstains.
    """
    prior, log_ratios = model.log_odds()
    votes = _build_votes_column(model.rules)
    weights = zip_with(
        votes,
        array(*map(lit, log_ratios)),
        lambda vote, rule_weights: get(rule_weights, vote),
    )
    quality = 1 / (
        1 + exp(-aggregate(weights, lit(prior), lambda acc, weight: acc + weight))
    )
    result = struct(
        votes.alias("votes"),
        quality.alias("quality"),
        (quality >= threshold).alias("kept"),
    )
    return with_struct_fields(signals, result)


def _build_votes_column(rules: Sequence[Rule]) -> Column:
    def build_vote(rule: Rule) -> Column:
        return (
            when(expr(rule.bad_if), BAD)
            .when(expr(rule.good_if), GOOD)
            .otherwise(ABSTAIN)
        )

    return array(*map(build_vote, rules))


def _run_m_step(
    rules: Sequence[Rule], expected_counts: list[tuple[list[int], float, float]]
) -> LabelModel:
    """Estimate the model from the prior and the expected good and bad document counts per vote combination."""
    on_good = [[_PRIOR_DOCUMENTS * share for share in _PRIOR_SHARES] for _ in rules]
    on_bad = [counts[::-1] for counts in on_good]
    for votes, n_good, n_bad in expected_counts:
        for rule_index, vote in enumerate(votes):
            on_good[rule_index][vote] += n_good
            on_bad[rule_index][vote] += n_bad
    n_good, n_bad = sum(on_good[0]), sum(on_bad[0])
    return LabelModel(
        rules,
        n_good / (n_good + n_bad),
        [[count / n_good for count in counts] for counts in on_good],
        [[count / n_bad for count in counts] for counts in on_bad],
    )


def _flatten_parameters(model: LabelModel) -> list[float]:
    return [
        model.good_share,
        *[prob for probs in (*model.on_good, *model.on_bad) for prob in probs],
    ]


def _drop_first(array_col: str, n: int) -> Column:
    return F.slice(array_col, n + 1, size(array_col))


def _with_sliding_windows(
    df: DataFrame, array_col: str, combine: Callable[[Column, Column], Column]
) -> DataFrame:
    """Replace an array of words with its sliding windows, built by repeatedly doubling the window width.

    Slicing inside a lambda instead would copy the whole array for every window.
    """
    width = 1
    while width < REPEAT_WINDOW:
        leading = F.slice(array_col, 1, greatest(size(array_col) - width, lit(0)))
        df = df.withColumn(
            array_col, zip_with(leading, _drop_first(array_col, width), combine)
        )
        width = 2 * width
    return df


def _with_duplicate_window_starts(
    df: DataFrame, windows_col: str, starts_col: str
) -> DataFrame:
    """Add the sorted start positions of duplicate windows, found by sorting and comparing adjacent windows."""

    def get_starts_if_equal(left: Column, right: Column) -> Column:
        return when(
            left["words"] == right["words"], array(left["start"], right["start"])
        )

    indexed = transform(
        windows_col,
        lambda window, start: struct(window.alias("words"), start.alias("start")),
    )
    pairs = array_compact(
        zip_with(windows_col, _drop_first(windows_col, 1), get_starts_if_equal)
    )
    sorted_df = df.withColumn(windows_col, sort_array(indexed))
    return sorted_df.withColumn(starts_col, sort_array(array_distinct(flatten(pairs))))
