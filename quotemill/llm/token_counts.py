"""Count byte-pair encoding (BPE) tokens without materializing them.

A word's token count is its number of initial symbols minus its number of merges, so no vocabulary
or id lookup is needed. The ``tokenizers`` library only handles normalization and pre-tokenization.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from quotemill.llm import corpus
from quotemill.llm.merging import PairRanks, compute_merge_steps

_BEFORE_SPACE = re.compile(r"(?<=\S)(?=[ \n])")
_MAX_CACHED_WORDS = 300_000
_MAX_CACHED_WORD_LENGTH = 64


@dataclass(frozen=True)
class MergeRules:
    """The subset of a ``tokenizer.json`` file needed to count tokens."""

    ranks: PairRanks
    word_end: str
    added_tokens: tuple[str, ...]
    word_splitter: str

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a byte-level BPE tokenizer, rejecting configs that could be counted incorrectly."""
        config = json.loads(Path(path).read_bytes())
        model = config["model"]
        added = config["added_tokens"]
        options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        unsupported = [model.get(name) for name in options]
        unsupported += [
            token[key] for token in added for key in ("single_word", "lstrip", "rstrip")
        ]
        unsupported += [token["normalized"] and config["normalizer"] for token in added]
        unsupported += [
            '"add_prefix_space": true' in json.dumps(config["pre_tokenizer"])
        ]
        if (
            model["type"] != "BPE"
            or any(unsupported)
            or {*ByteLevel.alphabet()} - {*model["vocab"]}
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        splitter_config = {
            **config,
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        return cls(
            {tuple(pair): rank for rank, pair in enumerate(pairs)},
            model["end_of_word_suffix"] or "",
            tuple(token["content"] for token in added),
            json.dumps(splitter_config),
        )


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row, without a shuffle.

    No BOS or EOS token is added, and a special token within a text counts as one token. Null and
    empty texts have zero tokens. Texts and words are never truncated. Duplicate rows and rows with
    a null id are counted like any other, extra columns are ignored, and empty input returns an
    empty result. The tokenizer file is read by the calling process; executors do not need it.
    """
    rules = MergeRules.load(tokenizer_path)

    @F.arrow_udf("bigint")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(rules)
        for texts in batches:
            yield pa.array([counter.count(text.as_py()) for text in texts], pa.int64())

    text = corpus.text_bytes()
    n_bytes = F.octet_length(text).cast("long")
    return docs.select(
        "doc_id", n_bytes.alias("n_bytes"), count_tokens_udf(text).alias("n_tokens")
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    max_tokens: int = 2048,
) -> DataFrame:
    """Count tokens per document and flag those exceeding a context length of ``max_tokens``."""
    path = tokenizer_path or corpus.tokenizer_file("word_bpe_49k.json")
    counts = count_tokens(corpus.read_table(spark, data_dir), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > max_tokens)


class TokenCounter:
    """Per-task token counter with a bounded cache of recently seen words."""

    def __init__(self, rules: MergeRules) -> None:
        self._rules = rules
        splitter = Tokenizer.from_str(rules.word_splitter)
        self._normalize = (
            splitter.normalizer.normalize_str if splitter.normalizer else str
        )
        self._split = splitter.pre_tokenizer.pre_tokenize_str
        self._drops_space = not self._split(self._normalize(" \t\n\v\f\r"))
        longest_first = sorted(rules.added_tokens, key=len, reverse=True)
        self._added = re.compile(
            "|".join(map(re.escape, longest_first)).encode() or b"(?!)"
        )
        self._chunks, self._words = _BoundedCache(self._count_chunk), _BoundedCache(
            self._count_word
        )

    def count(self, text: bytes) -> int:
        """Return the number of tokens in UTF-8 encoded text."""
        parts = self._added.split(text)
        counts = (
            sum(map(self._chunks.__getitem__, self._chunks_of(part))) for part in parts
        )
        return len(parts) - 1 + sum(counts)

    def _chunks_of(self, text: bytes) -> list[bytes]:
        """Split text at whitespace boundaries so that no word spans two chunks."""
        if self._drops_space:
            return text.split()
        return [
            chunk.encode()
            for chunk in _BEFORE_SPACE.split(text.decode(errors="replace"))
        ]

    def _count_chunk(self, chunk: bytes) -> int:
        words = self._split(self._normalize(chunk.decode(errors="replace")))
        return sum([self._words[word] for word, _ in words])

    def _count_word(self, word: str) -> int:
        symbols = [*word[:-1], word[-1] + self._rules.word_end]
        return len(symbols) - len(compute_merge_steps(symbols, self._rules.ranks))


class _BoundedCache(dict):
    """Memoization cache that stores only short keys and evicts all entries when full."""

    def __init__(self, function) -> None:
        super().__init__()
        self._function = function

    def __missing__(self, key):
        result = self._function(key)
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        if len(key) <= _MAX_CACHED_WORD_LENGTH:
            self[key] = result
        return result
