"""Synthetic documents and plain-Python reference implementations for operator tests."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    dict(doc_id="int64", text="string", lang="string", source="string", n_chars="int64")
)

# Synthetic edge cases: null, empty and blank text, non-Latin scripts and control-token lookalikes.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two  WORDS\n",
    "no\u00a0break\u2003em\u0085next\x1cfile\x00nul",
    "ΟΔΟΣ İstanbul Straße e\u0301 É ǅ",
    "日本語のテキスト 🙂👩‍👩‍👧 \U00010348",
    "<s> </s> <|endoftext|><|startoftext|> <|ENDOFTEXT|> <unk> <0x41> END",
    "it's THEY'RE 12345 3.14 #*$%&|<> \r\n\r\n" + " " * 37 + "x",
]

# Column names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = "key row size count node first part spans kept host line start stream range ids".split()


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def make_document(
    doc_id: int | None, text: str | None, source: str | None = "a"
) -> dict:
    length = None if text is None else len(text)
    return dict(doc_id=doc_id, text=text, lang=None, source=source, n_chars=length)


def make_documents(
    texts: Iterable[str | None], start_id: int = 0, source: str | None = "a"
) -> list[dict]:
    return [
        make_document(doc_id, text, source)
        for doc_id, text in enumerate(texts, start_id)
    ]


def make_edge_case_documents(long_doc_words: int = 60_000) -> list[dict]:
    """Build documents with edge-case and long texts, duplicate rows and IDs, and null fields."""
    return [
        *make_documents(EDGE_CASE_TEXTS, -3),
        make_document(100, generate_text(100, long_doc_words)),
        *[make_document(101, generate_text(101, 50))] * 2,
        make_document(102, generate_text(102, 50)),
        make_document(102, generate_text(103, 60), None),
        make_document(None, generate_text(104, 50)),
        make_document(None, generate_text(105, 70), None),
    ]


def documents(spark, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), DOCUMENT_SCHEMA)
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, plus a map column that cannot be hashed or sorted."""
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    return df.withColumns(
        {**extra_columns, "odd.name": F.create_map(F.lit(1), F.lit(2))}
    )


def reference_connected_components(
    ids: list[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(members) for node, members in components.items()}
