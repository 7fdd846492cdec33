"""Quality filtering based on per-host line frequency, using only DataFrame functions.

One pass reduces each text to a few metrics and the hashes of its normalised lines. Boilerplate is
detected from those hashes, and the texts are read again only to remove the matching lines.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    flatten,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from vouchgraph.llm.rows import (
    document_key,
    let,
    pack_columns,
    checkpoint_rows,
    total,
    unpack_columns,
    text_or_empty,
    split_words,
)
from vouchgraph.operators.skew import skew_join
from vouchgraph.sources.scratch import release

_SYMBOL_PATTERN = "[#*$%&|<>]"
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_RESULT_COLUMNS = ("base_failed", "kept", "n_lines_removed", "n_words_removed")
_PAGE_COLUMNS = ["key", "host", "content", "n_words"]
_LINE_KEYS = ["host", "line_hash"]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document filtering and boilerplate detection.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in n-grams of ``repeat_window`` words that repeat within it.

    A line is boilerplate on a host if it appears in more than ``max_line_documents`` of the host's
    distinct documents, regardless of host size. Lines of at most ``short_line_words`` words can
    recur by chance, so they must also appear in more than ``max_line_share`` of those documents.

    A document is too short after boilerplate removal if the removal leaves fewer than
    ``min_words_left`` words, or less than ``min_share_left`` of its words.

    Lines shared only by near duplicates are not boilerplate. If most documents containing a line
    would become too short, those are treated as near duplicates and count as one. If the line still
    qualifies, they lose it only if all such lines total less than ``min_share_left`` of their words.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_line_documents: int = 3
    max_line_share: float = 0.01
    min_words_left: int = 15
    min_share_left: float = 0.3
    short_line_words: int = 2


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and add quality metrics and results to every row.

    Metrics describe the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (non-blank lines equal to an earlier one) and ``n_repeat_words``. Results are ``base_failed``,
    ``kept`` (neither failed nor too short after removal), ``n_lines_removed`` and ``n_words_removed``.

    Line comparison ignores case, spacing and numeric values. Documents with the same lines count as
    one, so duplicate rows and texts don't inflate line frequencies. Blank lines are preserved. Null
    and empty texts are left unchanged, get zero metrics and fail. Rows with a null host are treated
    as one host; ids may be null. Other columns pass through unless named like an output column.
    Empty input gives empty output.
    """
    key = struct(document_key().alias("document"), col(host).alias("host"))
    profile = _compute_text_metrics(text_or_empty(), rules.repeat_window)
    profiles = checkpoint_rows(docs.select(key.alias("key"), inline(array(profile))))
    boilerplate = _find_boilerplate_lines(profiles, rules)
    metrics = profiles.select("key", *_METRIC_COLUMNS).distinct()
    results = checkpoint_rows(
        _apply_quality_rules(metrics.join(boilerplate, "key", "left"), rules)
    )
    release(profiles)

    joined = skew_join(pack_columns(docs, key=key), results, "key")
    cleaned_text = _remove_lines(col("row.text"), col("cut_lines"))
    return unpack_columns(joined, *_METRIC_COLUMNS, *_RESULT_COLUMNS, text=cleaned_text)


def _compute_text_metrics(text: Column, repeat_window: int) -> Column:
    """Compute a text's metrics, plus the number, hash and word count of each non-blank line."""

    def parse_line(line: Column, line_no: Column) -> Column:
        return struct(
            line_no.alias("no"), line.alias("text"), split_words(line).alias("words")
        )

    def hash_line(line: Column) -> Column:
        normalised = regexp_replace(lower(concat_ws(" ", line["words"])), "[0-9]+", "0")
        return struct(
            line["no"].alias("line_no"),
            xxhash64(normalised).alias("line_hash"),
            size(line["words"]).alias("line_words"),
        )

    def build_profile(lines: Column) -> Column:
        all_words = flatten(lines["words"])
        metrics = (
            size(all_words),
            length(concat_ws("", all_words)),
            regexp_count(text, lit(_SYMBOL_PATTERN)),
            size(lines) - size(array_distinct(lines["text"])),
            let(all_words, lambda words: _count_repeated_words(words, repeat_window)),
        )
        metric_cols = (
            metric.cast("long").alias(name)
            for metric, name in zip(metrics, _METRIC_COLUMNS)
        )
        return struct(*metric_cols, transform(lines, hash_line).alias("lines"))

    numbered_lines = transform(split(text, "\n"), parse_line)
    return let(
        F.filter(numbered_lines, lambda line: size(line["words"]) > 0), build_profile
    )


def _count_repeated_words(all_words: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams of ``ngram_size`` words that occur more than once."""
    starts = sequence(lit(0), size(all_words) - ngram_size)

    def build_ngram(start: Column) -> Column:
        return concat_ws(
            " ", *(all_words[start + offset] for offset in range(ngram_size))
        )

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["text"].isin(
                *(get(sorted_ngrams, index + offset)["text"] for offset in (-1, 1))
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(start - get(repeat_starts, index - 1), lit(ngram_size))

        return total(transform(repeat_starts, count_new_words))

    def count_from_ngrams(ngrams: Column) -> Column:
        sorted_ngrams = sort_array(
            arrays_zip(ngrams.alias("text"), starts.alias("start"))
        )
        has_repeats = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_repeats,
            let(let(sorted_ngrams, find_repeat_starts), count_covered_words),
        ).otherwise(0)

    has_multiple_ngrams = size(all_words) > ngram_size
    return when(
        has_multiple_ngrams, let(transform(starts, build_ngram), count_from_ngrams)
    ).otherwise(0)


def _find_boilerplate_lines(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    """Return ``(key, cut_lines, cut_words)`` for documents that contain boilerplate."""
    is_near_duplicate = _is_too_short_after_removal(
        total(col("lines.line_words")), rules
    )
    pages = checkpoint_rows(
        _find_frequent_lines(profiles, rules).withColumn("is_copy", is_near_duplicate)
    )
    lines = pages.select(*_PAGE_COLUMNS, "is_copy", inline("lines"))
    duplicate_counts = (
        lines.filter("is_copy")
        .groupBy(_LINE_KEYS)
        .agg(count_distinct("content").alias("copies"))
    )

    n_duplicates = coalesce("copies", lit(0))
    n_others = col("with_line") - n_duplicates
    mostly_duplicates = n_duplicates > n_others
    line_struct = struct(
        "line_no", "line_words", (col("is_copy") & mostly_duplicates).alias("copied")
    )
    candidates = (
        skew_join(lines, checkpoint_rows(duplicate_counts), _LINE_KEYS)
        .filter(~mostly_duplicates | (n_others + 1 > rules.max_line_documents))
        .groupBy("key", "n_words")
        .agg(collect_set(line_struct).alias("lines"))
    )
    n_copied_words = total(F.filter("lines", lambda line: line["copied"])["line_words"])
    is_main_content = n_copied_words >= rules.min_share_left * col("n_words")
    lines_to_remove = when(
        is_main_content, F.filter("lines", lambda line: ~line["copied"])
    ).otherwise(col("lines"))
    n_removed = total(lines_to_remove["line_words"])
    return candidates.select(
        "key",
        lines_to_remove["line_no"].alias("cut_lines"),
        n_removed.alias("cut_words"),
    )


def _find_frequent_lines(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each document's ``lines`` that exceed the per-host frequency thresholds, if any."""
    pages = profiles.select(
        "key",
        "n_words",
        "lines",
        xxhash64("key.host").alias("host"),
        xxhash64("lines.line_hash").alias("content"),
    )
    lines = pages.select(*_PAGE_COLUMNS, inline("lines"))
    host_counts = pages.groupBy("host").agg(count_distinct("content").alias("on_host"))
    line_counts = lines.groupBy(*_LINE_KEYS, "line_words").agg(
        count_distinct("content").alias("with_line")
    )
    recurring_lines = checkpoint_rows(
        line_counts.filter(col("with_line") > rules.max_line_documents)
    )
    is_long = col("line_words") > rules.short_line_words
    frequent_lines = checkpoint_rows(
        skew_join(recurring_lines, host_counts, "host", "inner")
        .filter(is_long | (col("with_line") > rules.max_line_share * col("on_host")))
        .select(*_LINE_KEYS, "with_line")
    )
    matched_lines = skew_join(lines, frequent_lines, _LINE_KEYS, "inner")
    line_struct = struct("line_no", "line_hash", "line_words", "with_line")
    return matched_lines.groupBy(_PAGE_COLUMNS).agg(
        collect_set(line_struct).alias("lines")
    )


def _is_too_short_after_removal(n_removed: Column, rules: QualityRules) -> Column:
    min_remaining = greatest(
        lit(rules.min_words_left), rules.min_share_left * col("n_words")
    )
    return (n_removed > 0) & (col("n_words") - n_removed < min_remaining)


def _apply_quality_rules(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    n_words = col("n_words")
    n_removed = coalesce("cut_words", lit(0))
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    is_too_short = _is_too_short_after_removal(n_removed, rules)
    n_lines_removed = coalesce(array_size("cut_lines"), lit(0)).cast("long")
    results = (base_failed, ~base_failed & ~is_too_short, n_lines_removed, n_removed)
    return metrics.withColumns(dict(zip(_RESULT_COLUMNS, results))).drop("cut_words")


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_numbers, lambda line_no: lines[line_no]), "\n"
        )

    return when(line_numbers.isNull(), text).otherwise(
        let(split(text, "\n"), join_remaining_lines)
    )
