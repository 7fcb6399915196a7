"""Rule-based quality filtering: a table of thresholds compiled into one projection of built-in expressions.

The measures follow Rae et al., "Scaling Language Models" (2021), appendix A. Each text is evaluated in full and
independently, in the JVM, with no shuffle or UDF. The cost is O(n log n) in its word count.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    right,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tradeloom.llm.columns import let, named_struct, null_to_empty, words
from tradeloom.llm.stop_words import STOP_WORDS


class Rule(NamedTuple):
    """Inclusive bounds on a measure, either of which may be None. Applies only to ``languages``, if given."""

    name: str
    measure: str
    minimum: float | None
    maximum: float | None
    languages: Sequence[str] | None = None


DEFAULT_RULES = (
    Rule("too_short", "n_words", 50, None),
    Rule("odd_word_length", "mean_word_length", 3, 12, tuple(STOP_WORDS)),
    Rule("many_symbols", "symbols_per_word", None, 0.1),
    Rule("few_letters", "letterless_word_ratio", None, 0.3),
    Rule("shouting", "upper_word_ratio", None, 0.5),
    Rule("few_stop_words", "stop_word_ratio", 0.02, None, tuple(STOP_WORDS)),
    Rule("repeated_phrases", "repeat_word_ratio", None, 0.5),
    Rule("repeated_lines", "dup_line_ratio", None, 0.5),
    Rule("bullet_list", "bullet_line_ratio", None, 0.9),
    Rule("cut_lines", "ellipsis_line_ratio", None, 0.3),
)

# Each ratio's numerator and denominator.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "letterless_word_ratio": ("n_letterless_words", "n_words"),
    "upper_word_ratio": ("n_upper_words", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "doubled_word_ratio": ("n_doubled_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
    "sentence_line_ratio": ("n_sentence_lines", "n_lines"),
}
COUNTS = tuple(sorted({count for operands in RATIOS.values() for count in operands}))

_SYMBOL = r"[#*$%&|<>]"
_BULLET_LINE = r"\A\s*[-*•‣◦·]\s"
_ELLIPSIS_LINE = r"(\.\.\.|…)\z"
_SENTENCE_LINE = r"""[\p{L}\p{N})][.?!。]["”»]?\z"""
_WHITESPACE_CHARS = " \t\x0b\x0c\r"
_LOW_32_BITS_MASK = (1 << 32) - 1


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Each trigram's hash (high bits) and position (low bits) are packed into a long, so a cheap numeric sort groups equal
    hashes. Only trigrams with a duplicate hash are then sorted by their text, so collisions cannot affect the count.
    """

    def find_duplicates(
        sorted_items: Column, key: Callable[[Column], Column]
    ) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(get(sorted_items, i + 1))) | (
                key(item) == key(get(sorted_items, i - 1))
            )

        return F.filter(sorted_items, is_duplicate)

    def get_trigram(start: Column) -> list[Column]:
        return [get(tokens, start), get(tokens, start + 1), get(tokens, start + 2)]

    def unpack_trigram(value: Column) -> Column:
        start = value.bitwiseAND(_LOW_32_BITS_MASK).cast("int")
        return named_struct(phrase=concat_ws(" ", *get_trigram(start)), start=start)

    starts = sequence(lit(0), size(tokens) - 3)
    packed = sort_array(
        transform(
            starts, lambda start: shiftleft(xxhash64(*get_trigram(start)), 32) + start
        )
    )
    candidates = let(
        packed,
        lambda items: find_duplicates(items, lambda value: shiftright(value, 32)),
    )
    trigrams = sort_array(transform(candidates, unpack_trigram))
    duplicates = let(
        trigrams, lambda items: find_duplicates(items, lambda item: item.phrase)
    )
    covered_positions = flatten(
        transform(duplicates, lambda item: sequence(item.start, item.start + 2))
    )
    return when(size(tokens) > 3, size(array_distinct(covered_positions))).otherwise(0)


def _compute_counts(text: Column, names: Sequence[str]) -> Column:
    stop_words = {
        form
        for entry in STOP_WORDS.values()
        for word in entry.split()
        for form in (word, word.title())
    }

    def count_matches(items: Column, pattern: str) -> Column:
        return size(F.filter(items, lambda item: item.rlike(pattern)))

    def build_counts(
        tokens: Column,
        lines: Column,
        tokens_without_lowercase: Column,
        line_suffixes: Column,
    ) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": length(array_join(tokens, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_letterless_words": size(tokens_without_lowercase)
            - count_matches(tokens_without_lowercase, r"\p{L}"),
            "n_upper_words": count_matches(tokens_without_lowercase, r"\p{Lu}"),
            "n_stop_words": size(
                F.filter(tokens, lambda word: word.isin(*sorted(stop_words)))
            ),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_doubled_words": size(
                F.filter(tokens, lambda word, i: word == get(tokens, i - 1))
            ),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": count_matches(lines, _BULLET_LINE),
            "n_ellipsis_lines": count_matches(line_suffixes, _ELLIPSIS_LINE),
            "n_sentence_lines": count_matches(line_suffixes, _SENTENCE_LINE),
        }
        return named_struct(**{name: counts[name].cast("long") for name in names})

    def count_with_shared_arrays(tokens: Column, lines: Column) -> Column:
        shared_arrays = named_struct(
            unusual=F.filter(tokens, lambda word: ~word.rlike(r"\p{Ll}")),
            endings=transform(
                lines, lambda line: right(rtrim(line, lit(_WHITESPACE_CHARS)), lit(3))
            ),
        )
        return let(
            shared_arrays,
            lambda bound: build_counts(tokens, lines, bound.unusual, bound.endings),
        )

    split_text = named_struct(
        tokens=words(text),
        lines=F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")),
    )
    return let(
        split_text, lambda bound: count_with_shared_arrays(bound.tokens, bound.lines)
    )


def compute_text_measures(text: Column | str, names: Collection[str]) -> Column:
    """Return a struct of the requested ``COUNTS`` and ``RATIOS``, the counts those ratios need, and ``n_words``.

    Blank lines are not counted. Ratios are null for a text without words.
    """
    if unknown := set(names).difference(COUNTS, RATIOS):
        raise ValueError(f"unknown measures: {', '.join(sorted(unknown))}")
    ratios = {name: operands for name, operands in RATIOS.items() if name in names}
    required_counts = sorted(
        {"n_words", *names}.union(*ratios.values()).intersection(COUNTS)
    )

    def with_ratios(counts: Column) -> Column:
        ratio_cols = {
            name: try_divide(counts[numer], counts[denom])
            for name, (numer, denom) in ratios.items()
        }
        return named_struct(
            **{name: counts[name] for name in required_counts}, **ratio_cols
        )

    return let(_compute_counts(null_to_empty(text), required_counts), with_ratios)


def _violates_rule(rule: Rule, measures: Column) -> Column:
    value = measures[rule.measure]
    out_of_bounds = (value < lit(rule.minimum)) | (value > lit(rule.maximum))
    return (
        out_of_bounds
        if rule.languages is None
        else out_of_bounds & col("lang").isin(*rule.languages)
    )


def compile_rules(rules: Iterable[Sequence] = DEFAULT_RULES) -> Column:
    """Compile rules into a struct of ``measures``, ``failed_rules`` and ``kept``, computed from ``text`` and ``lang``.

    ``rules`` are :class:`Rule` tuples, or rows with the same columns. Only the measures they need are computed.
    """
    parsed_rules = [Rule(*rule) for rule in rules]

    def evaluate_rules(measures: Column) -> Column:
        names = array(
            *(when(_violates_rule(r, measures), r.name) for r in parsed_rules)
        ).cast("array<string>")
        failed_rules = F.filter(names, lambda name: name.isNotNull())
        return named_struct(
            measures=measures, failed_rules=failed_rules, kept=size(failed_rules) == 0
        )

    return let(
        compute_text_measures("text", [rule.measure for rule in parsed_rules]),
        evaluate_rules,
    )


def apply_quality_rules(
    documents: DataFrame, rules: Iterable[Sequence] = DEFAULT_RULES
) -> DataFrame:
    """Add ``quality``, the struct from :func:`compile_rules`, replacing any column of that name.

    Null text is treated as empty: its counts are 0, and its null ratios violate no rule. Bounds are inclusive.
    Language-specific rules skip documents with a different or null language. Texts are not truncated, duplicate rows
    get the same result, and empty input gives empty output.
    """
    return documents.withColumn("quality", compile_rules(rules))


def filter_by_quality(
    documents: DataFrame, rules: Iterable[Sequence] = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that pass every rule, unchanged."""
    return documents.filter(compile_rules(rules).kept)
