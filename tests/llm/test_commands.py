import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from quotemill.llm.cli import main
from quotemill.llm.corpus import tokenizer_file
from tests.llm.support import make_document, generate_text
from tests.support import collect_sorted_tuples

# (command line, output column to check, expected sorted values)
COMMANDS = [
    ("filter-quality --line-share 0.5", "doc_id", [0, 1, 2]),
    ("drop-near-duplicates --max-distance 0", "doc_id", [0, 2, 3]),
    ("remove-repeats --window 20", "doc_id", [2, 3]),
    ("group-embeddings --threshold 0.999", "component_id", [0, 0, 2, 3]),
    ("mix --weight b 2 --weight * 1 --documents 6", "source", list("aabbbb")),
    ("encode --model {model} --keep source", "source", list("aaab")),
    ("count-tokens --tokenizer {tokenizer}", "doc_id", [0, 1, 2, 3]),
    ("score --training {table} --width 4", "n_tokens", [2, 21, 21, 21]),
    ("shard --shards 1", "slot", [0, 1, 2, 3]),
    ("format-chats", "conv_id", [None] * 4),
]


@pytest.fixture
def table(tmp_path):
    """Write two duplicate documents, a distinct one and a short one, with vectors and chat data."""
    texts = [generate_text(0, 20), generate_text(0, 20), generate_text(1, 20), "short"]
    slopes = [0.0, 0.0, 1.0, -1.0]
    rows = [
        make_document(n, texts[n], "aaab"[n])
        | {"vec_id": n, "embedding": [1.0, slopes[n]], "prompt": "q", "completion": "a"}
        for n in range(4)
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "input.parquet")
    return str(tmp_path / "input.parquet")


@pytest.mark.parametrize(("line", "column", "expected"), COMMANDS)
def test_command_writes_expected_output(spark, table, tmp_path, line, column, expected):
    model, tokenizer = map(tokenizer_file, ("piece_bpe_32k.model", "word_bpe_49k.json"))
    paths = {"model": model, "tokenizer": tokenizer, "table": table}
    command, *options = (arg.format(**paths) for arg in line.split())
    main([command, table, str(tmp_path / "output"), *options])
    assert collect_sorted_tuples(pq.read_table(tmp_path / "output"), column) == [
        (value,) for value in expected
    ]


def test_does_not_overwrite_existing_directory(spark, table, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        main(["format-chats", table, str(tmp_path)])
    assert pq.read_table(table).num_rows == 4
