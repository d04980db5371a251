from collections import Counter

from quotemill.llm.quality import (
    QualityRules,
    filter_documents,
    evaluate_documents,
    quality_verdicts,
)
from tests.llm.support import (
    make_document,
    documents,
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import read_rows, collect_records, collect_sorted_tuples

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
FOOTER = "All rights reserved by nobody"


def base_measures(row):
    tokens = words(row["text"])
    lines = [line for line in (row["text"] or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in row["text"] or "")
    metrics = (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return (
        row["doc_id"],
        *metrics,
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


def test_base_metrics_on_edge_cases_and_threshold_boundaries(spark):
    repeated_prefix = "a b c d e x a b c d e "
    boundary_texts = [
        generate_text(1, 9),
        generate_text(2, 10),
        repeated_prefix + generate_text(3, 39),
        repeated_prefix + generate_text(4, 38),
        "a " * 6,
    ]
    rows = make_edge_case_documents() + make_documents(
        [*boundary_texts, "x\nx\n \n \nx \nx\r\nX"], 200
    )
    actual = evaluate_documents(with_conflicting_columns(documents(spark, rows)))
    assert Counter(collect_sorted_tuples(actual, *BASE_COLUMNS)) == Counter(
        map(base_measures, rows)
    )


def test_sample_corpus_retains_nearly_all_documents_passing_base_rules(
    spark, small_dir
):
    actual = quality_verdicts(spark, small_dir).toArrow()
    assert collect_sorted_tuples(actual, *BASE_COLUMNS) == sorted(
        map(base_measures, read_rows(small_dir, "documents"))
    )
    verdict_counts = Counter(collect_sorted_tuples(actual, "base_failed", "kept"))
    assert verdict_counts[True, True] == 0
    assert verdict_counts[False, False] < 0.02 * verdict_counts[False, True]


def test_line_frequency_counts_distinct_texts_per_host(spark, no_broadcasts):
    footer_variants = [
        FOOTER,
        FOOTER.upper(),
        f"  {FOOTER}\r",
        FOOTER.replace(" ", "\t"),
        FOOTER,
        FOOTER,
    ]
    rows = [
        *make_documents(
            [
                f"{generate_text(n, 20)}\n{line}"
                for n, line in enumerate(footer_variants)
            ],
            0,
            None,
        ),
        *make_documents(
            [f"{generate_text(n, 60)}\n{FOOTER}\n{FOOTER}" for n in range(5)],
            10,
            "five times",
        ),
        *make_documents([f"{generate_text(0, 20)}\n{FOOTER}"] * 30, 20, "copies"),
    ]
    actual = collect_sorted_tuples(
        evaluate_documents(documents(spark, rows)), "doc_id", "removed_lines", "kept"
    )
    assert actual == [
        (row["doc_id"], [] if row["source"] else [1], True) for row in rows
    ]


def test_boilerplate_line_must_exceed_host_share_threshold(spark):
    texts = [
        generate_text(n, 20) + "\nten" * (n < 10) + "\neleven" * (n < 11)
        for n in range(100)
    ]
    actual = evaluate_documents(
        documents(spark, make_documents(texts)), QualityRules(line_share=0.1)
    )
    assert collect_sorted_tuples(actual, "doc_id", "removed_lines")[9:12] == [
        (9, [2]),
        (10, [1]),
        (11, []),
    ]


def test_filter_strips_boilerplate_and_drops_mostly_boilerplate_documents(spark):
    boilerplate = generate_text(99, 12)
    bodies = [
        generate_text(n, length) for n, length in enumerate([40, 40, 40, 40, 12, 11])
    ]
    rows = make_documents([f"{boilerplate}\n{body}" for body in bodies], 200)
    df = with_conflicting_columns(
        documents(spark, rows + rows[:1] + make_edge_case_documents())
    )
    filtered_df = filter_documents(df)
    assert filtered_df.dtypes == df.dtypes
    expected = [make_document(200, bodies[0]), *make_documents(bodies[:5], 200)]
    expected += [
        row for row in make_edge_case_documents() if not base_measures(row)[-1]
    ]
    assert Counter(collect_sorted_tuples(filtered_df, *rows[0])) == Counter(
        tuple(row.values()) for row in expected
    )


def test_empty_input(spark):
    assert collect_records(evaluate_documents(documents(spark, []))) == []
