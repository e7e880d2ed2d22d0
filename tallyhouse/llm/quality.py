"""Text quality rules, compiled from a threshold table into one projection of Spark built-ins.

Each text is split once into words and once into lines. A single expression derives the counts,
ratios and pass/fail result from those, so the job is a scan with no shuffle, join or Python UDF.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tasks import quoted
from tallyhouse.llm.words import WORD_PATTERN

COUNT_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_stop_words",
    "n_letter_words",
    "n_shouted_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

# Each ratio's numerator and denominator.
RATIO_METRICS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "letter_word_ratio": ("n_letter_words", "n_words"),
    "shouted_word_ratio": ("n_shouted_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by at this are from have not
    der die das und in den von zu mit ist des dem nicht ein eine einen auf für als sich im auch
    le la les de des du et un une en est que qui dans pour pas sur par au avec ce il
    el la los las de del y que en un una es por con para se no al su como lo más
""".split()


@dataclass(frozen=True)
class QualityRule:
    """One row of a threshold table: a count or ratio must be between ``least`` and ``most``.

    Both bounds are inclusive, and either may be None. ``where`` is a SQL predicate on the document
    columns, such as ``source <> 'code'``; the rule applies only to rows where it is true.
    """

    name: str
    metric: str
    least: float | None = None
    most: float | None = None
    where: str | None = None

    def __post_init__(self):
        if self.metric not in (*COUNT_METRICS, *RATIO_METRICS):
            raise ValueError(f"rule {self.name} tests the unknown metric {self.metric}")
        if self.least is None and self.most is None:
            raise ValueError(f"rule {self.name} has no bound")
        if None not in (self.least, self.most) and self.least > self.most:
            raise ValueError(f"no text can meet rule {self.name}")


BASE_RULES = (
    QualityRule("too_short", "n_words", least=20),
    QualityRule("repeated_passages", "repeat_word_ratio", most=0.3),
)

# Most thresholds come from Rae et al., "Scaling language models", 2021, appendix A.1.
RULES = (
    *BASE_RULES,
    QualityRule("odd_word_length", "mean_word_length", least=3, most=10),
    QualityRule("many_symbols", "symbol_ratio", most=0.1),
    QualityRule("few_stop_words", "stop_word_ratio", least=0.04),
    QualityRule("few_letters", "letter_word_ratio", least=0.8),
    QualityRule("shouting", "shouted_word_ratio", most=0.5),
    QualityRule("repeated_lines", "dup_line_ratio", most=0.3),
    QualityRule("only_bullets", "bullet_line_ratio", most=0.9),
    QualityRule("cut_off_lines", "ellipsis_line_ratio", most=0.3),
)


def rules_from_table(
    thresholds_df: DataFrame, max_rules: int = 1000
) -> list[QualityRule]:
    """Load rules, sorted by name, from a table whose columns match the ``QualityRule`` fields.

    All rules compile into one expression, so more than ``max_rules`` rows raises ``ValueError``.
    """
    rows = thresholds_df.take(max_rules + 1)
    if len(rows) > max_rules:
        raise ValueError(
            f"the threshold table has more than {max_rules} rules; raise max_rules"
        )
    return sorted(
        (QualityRule(**row.asDict()) for row in rows), key=lambda rule: rule.name
    )


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    *,
    text_column: str = "text",
    stop_words: Iterable[str] = STOP_WORDS,
    window_words: int = 8,
) -> DataFrame:
    """Add the ``COUNT_METRICS``, ``failed_rules`` and ``kept`` columns, computed on each full text.

    A word is a run of characters other than ASCII whitespace, and only lines with a word count.
    ``n_dup_lines`` counts lines equal to an earlier line. ``n_repeat_words`` counts words covered by
    n-grams of length ``window_words`` that occur at least twice, including the first occurrence.

    A null text is treated as empty, so all its counts and ratios are 0. Bounds are inclusive.
    Runtime is O(n log n) in the text length. All rows, including duplicates, keep their other
    columns; existing columns with the output names are replaced. Empty input yields no rows.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    text = F.coalesce(F.col(quoted(text_column)), F.lit(""))
    counts = _compute_counts(
        text, sorted({word.lower() for word in stop_words}), window_words
    )
    temp_column = "_" + max(docs.columns, key=len)
    output_columns = {
        name: F.col(quoted(temp_column))[name]
        for name in (*COUNT_METRICS, "failed_rules", "kept")
    }
    assessed_df = docs.withColumn(
        temp_column,
        _evaluate_once(counts, lambda metrics: _evaluate_rules(metrics, rules)),
    )
    return assessed_df.withColumns(output_columns).drop(temp_column)


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, **options: object
) -> DataFrame:
    """Return the rows that pass ``assess_quality`` with these options, with the input schema."""
    row_column = "_" + max(docs.columns, key=len)
    assessed_df = assess_quality(
        docs.withColumn(row_column, F.struct("*")), rules, **options
    )
    return assessed_df.where("kept").select(f"{quoted(row_column)}.*")


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``.

    A named column is not enough: during predicate pushdown, Spark inlines the column's expression
    into every use, including those evaluated once per word.
    """
    return F.transform(F.array(value), body)[0]


def _count_if(values: Column, predicate: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(values, predicate))


def _compute_counts(text: Column, stop_words: list[str], window_words: int) -> Column:
    max_stop_word_len = max(map(len, stop_words), default=0)
    # Compare hashes because Spark looks up numbers several times faster than strings.
    stop_hashes = [F.xxhash64(F.lit(word)) for word in stop_words]

    def is_stop_word(word: Column) -> Column:
        return (F.length(word) <= max_stop_word_len) & F.xxhash64(F.lower(word)).isin(
            stop_hashes
        )

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_stop_words": _count_if(words, is_stop_word),
            "n_letter_words": _count_if(words, lambda word: word.rlike(r"\p{L}")),
            "n_shouted_words": _count_if(
                words, lambda word: word.rlike(r"^\p{Lu}{2}\P{Ll}*+\z")
            ),
            "n_repeat_words": _count_words_in_repeated_windows(words, window_words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": _count_if(
                lines, lambda line: line.rlike(r"^\s*+[-*•‣◦]\s")
            ),
            "n_ellipsis_lines": _count_if(
                lines, lambda line: line.rlike(r"(\.\.\.|…)\s*+\z")
            ),
        }
        return F.struct(
            *(counts[name].cast("long").alias(name) for name in COUNT_METRICS)
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _evaluate_once(
        all_words,
        lambda words: _evaluate_once(
            all_lines, lambda lines: build_counts(words, lines)
        ),
    )


def _count_words_in_repeated_windows(words: Column, window_size: int) -> Column:
    """Count the words covered by windows that occur more than once.

    Sorting by hash makes duplicate windows adjacent; comparing their words confirms each match.
    """

    def get_window(start: Column) -> Column:
        return F.slice(words, start + 1, window_size)

    def find_repeated_starts(sorted_entries: Column) -> Column:
        def has_duplicate(entry: Column, i: Column) -> Column:
            matches_previous, matches_next = (
                other.hash.eqNullSafe(entry.hash)
                & (get_window(other.start) == get_window(entry.start))
                for other in (
                    F.get(sorted_entries, i - 1),
                    F.get(sorted_entries, i + 1),
                )
            )
            return matches_previous | matches_next

        return F.sort_array(F.filter(sorted_entries, has_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(window_size)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_repeated_words(hashes: Column) -> Column:
        entries = F.transform(
            hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
        )
        n_covered = _evaluate_once(
            _evaluate_once(F.sort_array(entries), find_repeated_starts),
            count_covered_words,
        )
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes), n_covered
        ).otherwise(0)

    return F.when(
        F.size(words) > window_size,
        _evaluate_once(_hash_windows(words, window_size), count_repeated_words),
    ).otherwise(0)


def _hash_windows(words: Column, window_size: int) -> Column:
    """Hash each sliding window of words by recursively combining the hashes of its two halves."""
    if window_size == 1:
        return words
    step = window_size // 2

    def combine_halves(half_hashes: Column) -> Column:
        n_windows = F.size(half_hashes) - step
        first = F.slice(half_hashes, 1, n_windows)
        second = F.slice(half_hashes, step + 1, n_windows)
        return F.zip_with(first, second, lambda left, right: F.xxhash64(left, right))

    return _evaluate_once(_hash_windows(words, window_size - step), combine_halves)


def _evaluate_rules(counts: Column, rules: Sequence[QualityRule]) -> Column:
    def get_metric(name: str) -> Column:
        if name in COUNT_METRICS:
            return counts[name]
        numerator, denominator = RATIO_METRICS[name]
        return F.coalesce(
            F.try_divide(counts[numerator], counts[denominator]), F.lit(0.0)
        )

    def is_violated(rule: QualityRule) -> Column:
        value = get_metric(rule.metric)
        return F.expr(rule.where or "true") & (
            (value < rule.least) | (value > rule.most)
        )

    violations = F.array(
        *(F.when(is_violated(rule), rule.name) for rule in rules)
    ).cast("array<string>")
    return _evaluate_once(
        F.array_distinct(F.array_compact(violations)),
        lambda failed_rules: F.struct(
            *(counts[name].alias(name) for name in COUNT_METRICS),
            failed_rules.alias("failed_rules"),
            (F.size(failed_rules) == 0).alias("kept"),
        ),
    )
