"""Counts and ratios for text quality filtering, computed as Spark expressions over whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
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

from oddsmith.llm.frames import ID_COLUMNS, passthrough_columns, let, split_words

REPEAT_WINDOW = 3

# Maps each ratio to its (numerator, denominator) columns.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "short_word_share": ("n_short_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
}


def _values_with_duplicate_keys(
    entries: Column, key: Callable[[Column], Column], value: Callable[[Column], Column]
) -> Column:
    """Return the distinct values of entries whose key occurs more than once. Entries must sort by their key."""

    def find_adjacent_duplicates(sorted_entries: Column) -> Column:
        def entry_at(index: Column) -> Column:
            return get(sorted_entries, index)

        duplicate_indices = F.filter(
            sequence(lit(0), size(sorted_entries)),
            lambda index: key(entry_at(index)) == key(entry_at(index + 1)),
        )
        pairs = transform(
            duplicate_indices,
            lambda index: array(value(entry_at(index)), value(entry_at(index + 1))),
        )
        return array_distinct(flatten(pairs))

    return let(sort_array(entries), find_adjacent_duplicates)


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Sorting integers is much faster than sorting strings, so only n-grams that share a hash are compared as text.
    """

    def ngram_positions(start: Column) -> list[Column]:
        return [start + offset for offset in range(REPEAT_WINDOW)]

    def to_hash_entry(start: Column) -> Column:
        return shiftleft(
            xxhash64(*[get(words, pos) for pos in ngram_positions(start)]), 32
        ).bitwiseOR(start)

    def to_phrase_entry(start: Column) -> Column:
        phrase = concat_ws(" ", *[get(words, pos) for pos in ngram_positions(start)])
        return struct(phrase.alias("phrase"), start.alias("start"))

    candidates = _values_with_duplicate_keys(
        transform(sequence(lit(0), size(words) - REPEAT_WINDOW), to_hash_entry),
        key=lambda entry: shiftright(entry, 32),
        value=lambda entry: entry.bitwiseAND(0xFFFFFFFF).cast("int"),
    )
    starts = _values_with_duplicate_keys(
        transform(candidates, to_phrase_entry),
        key=itemgetter("phrase"),
        value=itemgetter("start"),
    )
    covered_positions = array_distinct(
        flatten(transform(starts, lambda start: array(*ngram_positions(start))))
    )
    return when(size(words) > REPEAT_WINDOW, size(covered_positions)).otherwise(0)


def _text_count_columns(
    words: Column, word_chars: Column, lines: Column
) -> dict[str, Column]:
    return {
        "n_words": size(words),
        "word_chars": length(word_chars),
        "n_symbols": regexp_count(word_chars, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_ngram_words(words),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(words)),
        "n_short_words": size(F.filter(words, lambda word: length(word) <= 3)),
        "n_capitals": regexp_count(word_chars, lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(word_chars, lit(r"\P{L}")),
    }


def compute_text_statistics(
    documents: DataFrame, keep_columns: Iterable[str] = ID_COLUMNS
) -> DataFrame:
    """Compute the counts and ``RATIOS`` of every text without a shuffle.

    Words are split on ASCII whitespace and lengths are in code points. ``n_lines`` counts non-blank lines,
    and ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by trigrams that occur more than once. All statistics are zero for a null or blank text.
    """
    text = coalesce(col("text"), lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def compute_counts(parts: Column) -> Column:
        def build_counts_struct(word_chars: Column) -> Column:
            counts = _text_count_columns(parts["words"], word_chars, parts["lines"])
            return struct(
                *[count.cast("long").alias(name) for name, count in counts.items()]
            )

        return let(concat_ws("", parts["words"]), build_counts_struct)

    # A generator evaluates the counts once; the optimizer would inline a projection into every filter that uses it.
    counts = inline(
        transform(
            array(struct(split_words(text).alias("words"), lines.alias("lines"))),
            compute_counts,
        )
    )
    output_columns = {*RATIOS, *(name for pair in RATIOS.values() for name in pair)}
    ratios = {
        name: col(numerator) / greatest(col(denominator), lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    return documents.select(
        *passthrough_columns(keep_columns, output_columns), counts
    ).withColumns(ratios)
