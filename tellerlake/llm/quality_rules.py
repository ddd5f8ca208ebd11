"""Rejecting poor documents by a cascade of rules, in built-in expressions only.

The rules form one CASE expression, so a document pays only for those up to the first that rejects
it. A sample shows how long each rule takes and which documents it rejects, and the rules are put in
the order of rejections per unit of time. The order never changes which documents are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.llm.corpus import (
    WHITESPACE,
    WORD_PATTERN,
    let,
    extract_matches,
    text_or_empty,
    with_struct_fields,
)

SAMPLE_ROWS = 2_000

Measures = Mapping[str, Column]


def _filter_duplicated_entries(
    entries: Column, kind: Callable[[Column], Column]
) -> Column:
    """The entries whose kind another has too. They must sort by their kind first."""

    def tied(ordered: Column, entry: Column, n: Column) -> Column:
        return kind(entry).isin(
            kind(F.get(ordered, n - 1)), kind(F.get(ordered, n + 1))
        )

    return let(
        F.sort_array(entries), lambda ordered: F.filter(ordered, partial(tied, ordered))
    )


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a run of three that the text has more than once."""

    def hashed(third: Column, n: Column) -> Column:
        return F.shiftleft(F.hash(words[n], words[n + 1], third).cast("long"), 32) + n

    def spelled(entry: Column) -> Column:
        start = F.pmod(entry, F.lit(1 << 32)).cast("int") + 1
        return F.struct(F.slice(words, start, 3).alias("run"), start.alias("start"))

    # Sorting numbers, each a run's hash and place, leaves few runs to be sorted by their words.
    numbers = F.transform(F.slice(words, 3, F.size(words)), hashed)
    suspects = _filter_duplicated_entries(
        numbers, lambda entry: F.shiftright(entry, 32)
    )
    starts = _filter_duplicated_entries(
        F.transform(suspects, spelled), lambda entry: entry.run
    )["start"]
    places = F.flatten(
        F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
    )
    return F.size(F.array_distinct(places))


def build_measures(text: Column, words: Column) -> dict[str, Column]:
    """What a rule can ask about a text. Nothing is computed until one does."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_lines": F.size(lines),
        "n_dup_lines": let(
            lines, lambda each: F.size(each) - F.size(F.array_distinct(each))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_letter_words": F.regexp_count(text, F.lit(rf"\p{{L}}[^{WHITESPACE}]*")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    }
    return {name: count.cast("long") for name, count in counts.items()}


class Rule(NamedTuple):
    """A reason to reject a document. A null verdict does not reject."""

    name: str
    rejects: Callable[[Measures], Column]


TOO_SHORT = Rule("too_short", lambda m: m["n_words"] < 50)
REPEATED_WORDS = Rule(
    "repeated_words", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]
)
RULES = (
    TOO_SHORT,
    REPEATED_WORDS,
    Rule("repeated_lines", lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"]),
    Rule("many_symbols", lambda m: 100 * m["n_symbols"] > 10 * m["n_words"]),
    Rule(
        "word_length",
        lambda m: ~m["word_chars"].between(3 * m["n_words"], 10 * m["n_words"]),
    ),
    Rule("few_letters", lambda m: 100 * m["n_letter_words"] < 80 * m["n_words"]),
    Rule("shouting", lambda m: 100 * m["n_capitals"] > 50 * m["word_chars"]),
)


class RuleEstimate(NamedTuple):
    """A rule's nanoseconds per sampled document that reaches it, and the share that it rejects."""

    rule: Rule
    cost: float
    rejected: float


class SampleOutcome(NamedTuple):
    """The sampled documents on which the rules gave these verdicts, and each rule's total time."""

    verdicts: Sequence[bool]
    documents: int
    nanoseconds: Sequence[float]


def order_rules(
    rules: Sequence[Rule], outcomes: Sequence[SampleOutcome]
) -> list[RuleEstimate]:
    """Take next, each time, the rule with most rejections per cost among the documents left.

    A rule that only repeats the rejections of an earlier one thus moves to the back. Ties go to
    the cheaper rule, and then to the one given first.
    """
    waiting, ordered = dict(enumerate(rules)), []
    while waiting:
        left = max(sum(outcome.documents for outcome in outcomes), 1)
        estimates = {
            n: RuleEstimate(
                rule,
                max(sum(outcome.nanoseconds[n] for outcome in outcomes) / left, 1),
                sum(outcome.documents for outcome in outcomes if outcome.verdicts[n])
                / left,
            )
            for n, rule in waiting.items()
        }
        merits = {
            n: (each.rejected / each.cost, -each.cost) for n, each in estimates.items()
        }
        best = max(merits, key=merits.get)
        ordered.append(estimates[best])
        outcomes = [outcome for outcome in outcomes if not outcome.verdicts[best]]
        del waiting[best]
    return ordered


def estimate_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> list[RuleEstimate]:
    """Try and time every rule on about ``sample_rows`` documents; the best to run comes first.

    Only one row for each combination of verdicts is collected.
    """

    def trials(words: Column) -> Column:
        # Elements and fields are evaluated in order, so the clock is read right after each rule.
        known = build_measures(text_or_empty(), words)
        verdicts = [
            F.lit(False),
            *(rule.rejects(known).eqNullSafe(True) for rule in rules),
        ]
        clock = F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
        return F.array(
            *(F.struct(each.alias("rejects"), clock.alias("at")) for each in verdicts)
        )

    sample = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0)
    tried = sample.select(let(extract_matches(text_or_empty()), trials).alias("trials"))
    times = [
        F.expr(f"double(trials[{n + 1}].at - trials[{n}].at)")
        for n in range(len(rules))
    ]
    outcomes = tried.groupBy(F.slice("trials.rejects", 2, len(rules))).agg(
        F.count("*"), F.array(*map(F.sum, times))
    )
    return order_rules(rules, [SampleOutcome(*row) for row in outcomes.collect()])


def apply_cascade(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[str] = ()
) -> DataFrame:
    """Add ``rejected_by``, the first of these rules to reject, and the measures in ``report``.

    Reported measures are taken of every document, and the rules reuse them.
    """

    def judged(words: Column) -> Column:
        unpaid = build_measures(text_or_empty(), words)

        def verdict(paid: Column) -> Column:
            known = unpaid | {name: paid[name] for name in report}
            reason = F.when(F.lit(False), F.lit(None).cast("string"))
            for rule in rules:
                reason = reason.when(rule.rejects(known), rule.name)
            return paid.withField("rejected_by", reason)

        return let(F.struct(*(unpaid[name].alias(name) for name in report)), verdict)

    return with_struct_fields(docs, let(extract_matches(text_or_empty()), judged))


def judge_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and the measures in ``report``, with the rules in best order.

    Where several rules would reject a document, the measured order decides which one is named.

    A null or empty text measures 0 throughout and is too short. No text is too long. Each row is
    judged by itself, whatever its id and however often it occurs. Columns that have these names
    are replaced, and an empty table stays empty.
    """
    ordered = [estimate.rule for estimate in estimate_rules(docs, rules, sample_rows)]
    return apply_cascade(docs, ordered, report).withColumn(
        "kept", F.isnull("rejected_by")
    )
