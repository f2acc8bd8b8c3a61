"""Heuristic quality rules as a ledger of bits, in DataFrame operations only.

The texts are read once: every rule is evaluated, and its outcome is stored as one bit beside the measurements.
A policy is a versioned set of rules, so applying another one, or asking what a rule costs, reads only the ledger.
Most thresholds are those of Rae et al. (2021) and Raffel et al. (2020).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    bit_and,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    replace,
    right,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tickloom.llm.columns import WORD_PATTERN, text_or_empty, with_struct_fields
from tickloom.operators.rows import with_columns_once


class Rule(NamedTuple):
    bit: int
    name: str
    fails_if: str


# Stored ledgers rely on these bits: give a new or changed rule a new one.
RULES = (
    Rule(0, "too_short", "n_words < 50"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "too_long", "n_words > 100000"),
    Rule(3, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule(4, "many_symbols", "10 * n_symbols > n_words"),
    Rule(
        5,
        "repeated_lines",
        "10 * n_dup_lines > 3 * n_lines AND 5 * dup_line_chars > line_chars",
    ),
    Rule(6, "few_alphabetic_words", "5 * n_letterless_words > n_words"),
    Rule(7, "mostly_capitals", "2 * n_capitals > word_chars"),
    Rule(8, "mostly_bullets", "10 * n_bullet_lines > 9 * n_lines"),
    Rule(9, "many_ellipses", "10 * n_ellipsis_lines > 3 * n_lines"),
    Rule(10, "placeholder_text", "has_placeholder"),
)


@dataclass(frozen=True)
class Policy:
    """The rules that a document must pass, under a version that names the choice."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        bits = {rule.name: rule.bit for rule in RULES}
        return sum(1 << bits[name] for name in set(self.rules))

    def passes(self) -> Column:
        return col("failed_rules").bitwiseAND(self.mask) == 0


BASE_POLICY = Policy("base-1", ("too_short", "repeated_phrases"))
WEB_TEXT_POLICY = Policy("web-text-1", tuple(rule.name for rule in RULES))

_PHRASE_WORDS = 3
_POSITION_BITS = 32


def _phrase_words(words: Column, start: Column) -> list[Column]:
    return [words[start + step] for step in range(_PHRASE_WORDS)]


def _phrase_keys(words: Column) -> Column:
    """For every window of three words, its hash and position in one number. Plain numbers sort many times faster."""

    def key(_: Column, start: Column) -> Column:
        return shiftleft(
            xxhash64(*_phrase_words(words, start)), _POSITION_BITS
        ).bitwiseOR(start)

    return sort_array(
        transform(
            F.slice(words, 1, greatest(size(words) - (_PHRASE_WORDS - 1), lit(0))), key
        )
    )


def _find_candidate_phrases(words: Column, keys: Column) -> Column:
    """The windows that share their hash, sorted by their text, which alone decides whether they are equal."""

    def shares_hash(key: Column, place: Column) -> Column:
        before, after = (
            shiftright(get(keys, place + step).bitwiseXOR(key), _POSITION_BITS)
            for step in (-1, 1)
        )
        return (before == 0) | (after == 0)

    def phrase(key: Column) -> Column:
        start = key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *_phrase_words(words, start)).alias("text"),
            start.alias("start"),
        )

    return sort_array(transform(F.filter(keys, shares_hash), phrase))


def _normalize_whitespace(text: Column) -> Column:
    """The text after one blank, and with a blank for every other white space, so that words need no regex."""
    for space in "\t\n\v\f\r":
        text = replace(text, lit(space), lit(" "))
    return concat(lit(" "), text)


def _count_repeated_words(phrases: Column) -> Column:
    """The number of words that lie in a window which has an equal neighbour."""

    def repeats(phrase: Column, place: Column) -> Column:
        return (get(phrases, place - 1).text == phrase.text) | (
            get(phrases, place + 1).text == phrase.text
        )

    def positions(phrase: Column) -> Column:
        return sequence(phrase.start, phrase.start + (_PHRASE_WORDS - 1))

    return size(
        array_distinct(flatten(transform(F.filter(phrases, repeats), positions)))
    )


def _quality_metrics() -> dict[str, Column]:
    text = col("blanked")
    words = col("words")
    lines = col("lines")

    def characters(strings: Column) -> Column:
        return length(array_join(strings, ""))

    def lines_like(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    counts = {
        "n_words": size(words),
        "word_chars": characters(words),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_repeat_words": _count_repeated_words(col("phrases")),
        "n_letterless_words": regexp_count(text, lit(r" [^ \p{L}]++(?![^ ])")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_lines": size(lines),
        "line_chars": characters(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "dup_line_chars": characters(lines) - characters(array_distinct(lines)),
        "n_bullet_lines": lines_like(r"\A\s*[-*•‣◦▪]\s"),
        "n_ellipsis_lines": size(
            F.filter(
                lines, lambda line: right(rtrim(line), lit(4)).rlike(r"(\.{3}|…)$")
            )
        ),
    }
    placeholder = (
        text.contains("lorem ipsum")
        | text.contains("Lorem ipsum")
        | text.contains("Lorem Ipsum")
    )
    return {name: count.cast("bigint") for name, count in counts.items()} | {
        "has_placeholder": placeholder
    }


def evaluate_rules(
    documents: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text"
) -> DataFrame:
    """One row per input row: the columns ``keep``, the measurements of its text, and the bits ``failed_rules``.

    No row is shuffled, and the cost of a text of n words grows as n log n. A null text is an empty one: it measures
    0 and fails only ``too_short``. Null ids and repeated rows pass through, an empty table gives an empty ledger,
    and a kept column that has a measurement's name is replaced.
    """
    # An array that a lambda refers to is computed in a step of its own, or it would be rebuilt for every element.
    rows = with_columns_once(
        documents.select(
            struct(*keep).alias("kept"), text_or_empty(text).alias("text")
        ),
        blanked=_normalize_whitespace(col("text")),
        lines=F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    rows = with_columns_once(rows, words=array_remove(split("blanked", " "), ""))
    rows = with_columns_once(rows, keys=_phrase_keys(col("words")))
    rows = with_columns_once(
        rows, phrases=_find_candidate_phrases(col("words"), col("keys"))
    )
    measurements = _quality_metrics()
    rows = with_columns_once(rows, **measurements).select("kept", *measurements)
    bits = (
        when(expr(rule.fails_if), 1 << rule.bit).otherwise(0).cast("bigint")
        for rule in RULES
    )
    entry = struct(*measurements, sum(bits).alias("failed_rules"))
    kept = (
        col("kept")[name].alias(name)
        for name in keep
        if name.lower() not in {*measurements, "failed_rules"}
    )
    return with_struct_fields(rows, entry).select(*kept, *measurements, "failed_rules")


def persist_rule_results(ledger: DataFrame, path: str) -> DataFrame:
    """Write a ledger to a new folder and read it back, so that policies and ablations never touch the texts."""
    ledger.write.parquet(path)
    return ledger.sparkSession.read.schema(ledger.schema).parquet(path)


def apply_policy(ledger: DataFrame, policy: Policy = WEB_TEXT_POLICY) -> DataFrame:
    """Add ``kept``, and the ``policy`` version that decided it."""
    return ledger.withColumns({"kept": policy.passes(), "policy": lit(policy.version)})


def rule_ablations(ledger: DataFrame, policy: Policy = WEB_TEXT_POLICY) -> DataFrame:
    """What each rule of a policy costs. An empty ledger gives no rows.

    ``failing`` documents break the rule. ``regained`` documents, of ``regained_words``, would be kept without it.
    ``implied`` has the bits of the policy's other rules that every failing document breaks too.
    """
    failed = col("failed_rules").bitwiseAND(policy.mask).alias("failed")
    patterns = ledger.groupBy(failed).agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rules = [
        struct(
            lit(rule.name).alias("rule"), lit(1 << rule.bit).cast("bigint").alias("bit")
        )
        for rule in RULES
        if rule.name in policy.rules
    ]
    breaks = col("failed").bitwiseAND(col("bit")) != 0
    alone = col("failed") == col("bit")

    def total(column: str, where: Column) -> Column:
        return F.sum(when(where, col(column)).otherwise(0))

    return (
        patterns.select("*", inline(array(*rules)))
        .groupBy(lit(policy.version).alias("policy"), "rule")
        .agg(
            total("documents", breaks).alias("failing"),
            total("documents", alone).alias("regained"),
            total("words", alone).alias("regained_words"),
            coalesce(
                bit_and(when(breaks, col("failed").bitwiseXOR(col("bit")))), lit(0)
            ).alias("implied"),
        )
    )
