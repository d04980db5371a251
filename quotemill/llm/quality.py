"""Quality rules: remove per-host boilerplate lines and evaluate the remaining text.

Each text is scanned once to build a profile. Aggregation and evaluation use only those profiles.
"""

from collections import Counter
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from quotemill.llm import corpus
from quotemill.llm.batches import make_batch_udf
from quotemill.operators.lookup import LookupTable

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 5
_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_PROFILE_SCHEMA = (
    ", ".join(f"{name} bigint" for name in _METRICS)
    + ", lines array<struct<line: bigint, number: int, words: int>>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for boilerplate detection and document filtering.

    A line is boilerplate if it appears in more than ``line_documents`` of a host's documents and in
    more than the fraction ``line_share`` of them. ``host`` is the name of the host column.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated 5-grams. It is marked ``depleted`` if boilerplate
    removal drops over ``max_removed_percent`` of its words or leaves fewer than ``min_words``.
    """

    host: str = "source"
    line_documents: int = 5
    line_share: float = 0.01
    min_words: int = 10
    max_repeat_percent: int = 20
    max_removed_percent: int = 50


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's quality metrics, ``removed_lines`` line numbers and ``kept`` flag.

    Lines are compared after lowercasing and whitespace normalization. Identical texts count as one
    document regardless of id, so duplicates alone never turn a text into boilerplate; choosing
    among them is left to deduplication. Rows with no host are grouped together. Null and empty
    texts have no words and fail. Texts are never truncated. Duplicate rows and rows with a null id
    are evaluated normally, extra columns are ignored, and empty input returns an empty result.
    """
    return _apply_quality_rules(docs, rules).select("key.doc_id", "*").drop("key")


def filter_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_documents`, with all columns and boilerplate removed."""
    is_changed = ~F.col("kept") | (F.size("removed_lines") > 0)
    changes = (
        _apply_quality_rules(docs, rules)
        .filter(is_changed)
        .select("key", "kept", "removed_lines")
    )
    joined = corpus.join_results(
        corpus.to_keyed_rows(docs, _host_column(rules)), changes.distinct()
    )
    text = F.when(F.col("kept"), corpus.text_bytes("row.text"))
    return corpus.restore_documents(
        joined.filter(F.coalesce("kept", F.lit(True))),
        make_batch_udf(_remove_lines, "binary")(text, "removed_lines"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's quality metrics and pass/fail result, using source as the host."""
    return evaluate_documents(corpus.read_table(spark, data_dir))


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    profile = make_batch_udf(_profile_text, _PROFILE_SCHEMA)(corpus.text_bytes()).alias(
        "profile"
    )
    profiles = docs.select(
        corpus.row_key(_host_column(rules)), _host_column(rules).alias("host"), profile
    )
    profiles = corpus.stored(profiles.select("key", "host", "profile.*"), "profiles")

    lines = profiles.select("key", "host", F.inline("lines"))
    removals = (
        _find_boilerplate(profiles, lines, rules)
        .join(lines, ["host", "line"])
        .select("key", "number", "words")
        .distinct()
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list("number")).alias("numbers"),
            F.sum("words").alias("words"),
        )
    )

    num_words = F.col("n_words")
    num_removed = F.coalesce("words", F.lit(0))
    is_too_short = num_words < rules.min_words
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * num_words
    is_depleted = (num_words - num_removed < rules.min_words) | (
        100 * num_removed > rules.max_removed_percent * num_words
    )
    reason = F.when(is_too_short, "too_short").when(is_repetitive, "repetitive")
    reason = reason.when(is_depleted, "depleted")
    return profiles.join(removals, "key", "left").select(
        "key",
        *_METRICS,
        (is_too_short | is_repetitive).alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        F.coalesce("numbers", F.array()).alias("removed_lines"),
        num_removed.alias("n_removed_words"),
    )


def _find_boilerplate(
    profiles: DataFrame, lines: DataFrame, rules: QualityRules
) -> LookupTable:
    """Return the ``host, line`` pairs that exceed both boilerplate thresholds."""
    doc_count = F.count_distinct("key.content")
    host_counts = LookupTable.store(
        profiles.groupBy("host").agg(doc_count.alias("all")), "hosts"
    )
    line_counts = lines.groupBy("host", "line").agg(doc_count.alias("having"))
    candidates = corpus.stored(
        line_counts.filter(F.col("having") > rules.line_documents), "frequent-lines"
    )
    boilerplate = host_counts.join(candidates, ["host"]).filter(
        F.col("having") > rules.line_share * F.col("all")
    )
    return LookupTable.store(boilerplate.select("host", "line"), "boilerplate")


def _host_column(rules: QualityRules) -> Column:
    return F.coalesce(F.col(rules.host).cast("string"), F.lit(""))


def _profile_text(text: bytes) -> tuple:
    words, lines, unique_lines = [], [], set()
    word_chars = 0
    for line_number, line in enumerate(text.split(b"\n")):
        if line_words := line.split():
            normalized = b" ".join(line_words).decode(errors="replace")
            lines.append(
                (
                    xxh3_64_intdigest(normalized.lower().encode()) - 2**63,
                    line_number,
                    len(line_words),
                )
            )
            unique_lines.add(line)
            word_chars += len(normalized) - len(line_words) + 1
            words += line_words
    num_symbols = len(text) - len(text.translate(None, _SYMBOLS))
    return (
        len(words),
        word_chars,
        num_symbols,
        len(lines) - len(unique_lines),
        _count_repeated_words(words),
        lines,
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by an n-gram that occurs more than once."""

    def iter_ngrams():
        return zip(*(islice(words, offset, None) for offset in range(_REPEAT_WINDOW)))

    ngram_counts = Counter(iter_ngrams())
    if len(ngram_counts) > len(words) - _REPEAT_WINDOW:
        return 0
    num_covered = prev_end = 0
    for end, ngram in enumerate(iter_ngrams(), _REPEAT_WINDOW):
        if ngram_counts[ngram] > 1:
            num_covered += min(_REPEAT_WINDOW, end - prev_end)
            prev_end = end
    return num_covered


def _remove_lines(text: bytes, numbers: list[int]) -> bytes:
    to_remove = set(numbers)
    return b"\n".join(
        line for n, line in enumerate(text.split(b"\n")) if n not in to_remove
    )
