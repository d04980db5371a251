"""Chat formatting: normalize records of any supported layout into turns and render training text.

A record's fingerprint is a hash of its non-null nested field paths. Each distinct fingerprint maps
to one declarative `ChatLayout`, so a single table may mix layouts, as in a union of several
datasets or a directory of JSON Lines files. Only built-in Spark functions are used.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from quotemill.llm import corpus

_CONVERSATION_KEYS = ["conv_id", "record_id"]


@dataclass(frozen=True)
class FieldMapping:
    """Maps the texts at ``paths``, joined by blank lines, to one turn with a fixed ``role``.

    Only the first path is required. An ``optional`` turn is omitted if its text is empty.
    """

    role: str
    paths: tuple[str, ...]
    optional: bool = False

    @property
    def needed(self) -> tuple[str, ...]:
        """The field paths that this mapping requires in the input schema."""
        return () if self.optional else self.paths[:1]

    def turns(self, record: Column, schema_paths: set[str]) -> Column:
        """Build the array of turns from the mapped paths that exist in ``schema_paths``."""
        texts = [
            F.nullif(_extract_path(record, path), F.lit(""))
            for path in self.paths
            if path in schema_paths
        ]
        turns = F.array(_turn_struct(F.lit(self.role), F.concat_ws("\n\n", *texts)))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class MessageMapping:
    """Maps each element of the array ``each``, or the record itself, to a turn using its ``role`` field.

    ``text`` may point into a nested array, whose elements are then concatenated.
    """

    each: str | None
    role: str
    text: str
    aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        """The full field paths of the role and the text."""
        return tuple(
            f"{self.each}[].{path}" if self.each else path
            for path in (self.role, self.text)
        )

    needed = paths

    def turns(self, record: Column, schema_paths: set[str]) -> Column:
        """Build the array of turns, skipping null messages."""

        def to_turn(message: Column) -> Column:
            role = _extract_path(message, self.role)
            alias_cases = [
                F.when(role == alias, name) for alias, name in self.aliases.items()
            ]
            text = F.concat_ws("", _extract_path(message, self.text))
            return _turn_struct(F.coalesce(*alias_cases, role, F.lit("")), text)

        if not self.each:
            return F.array(to_turn(record))
        messages = reduce(getitem, self.each.split("."), record)
        return F.coalesce(F.transform(F.array_compact(messages), to_turn), F.array())


@dataclass(frozen=True)
class ChatLayout:
    """Defines how a record format maps to turns, and which field orders its records."""

    name: str
    parts: tuple[FieldMapping | MessageMapping, ...]
    order: str | None = None

    @property
    def needed(self) -> set[str]:
        """The field paths that this layout requires in the input schema."""
        return {path for mapping in self.parts for path in mapping.needed}

    @property
    def paths(self) -> set[str]:
        """All field paths that this layout reads, both required and optional."""
        return {
            path
            for mapping in self.parts
            for path in (*mapping.paths, self.order)
            if path
        }


def _make_single_turn_layout(
    name: str, user_paths: tuple[str, ...], assistant_path: str
) -> ChatLayout:
    return ChatLayout(
        name,
        (
            _SYSTEM_MAPPING,
            FieldMapping("user", user_paths),
            FieldMapping("assistant", (assistant_path,)),
        ),
    )


_SYSTEM_MAPPING = FieldMapping("system", ("system",), optional=True)
_ROLE_ALIASES = {"human": "user", "gpt": "assistant"}

LAYOUTS = (
    ChatLayout("turn_rows", (MessageMapping(None, "role", "text"),), order="turn"),
    ChatLayout(
        "messages", (_SYSTEM_MAPPING, MessageMapping("messages", "role", "content"))
    ),
    ChatLayout(
        "message_parts",
        (_SYSTEM_MAPPING, MessageMapping("messages", "role", "content[].text")),
    ),
    ChatLayout(
        "speakers",
        (
            _SYSTEM_MAPPING,
            MessageMapping("conversations", "from", "value", _ROLE_ALIASES),
        ),
    ),
    _make_single_turn_layout("instruction", ("instruction", "input"), "output"),
    _make_single_turn_layout(
        "instruction_response", ("instruction", "context"), "response"
    ),
    _make_single_turn_layout("completion", ("prompt",), "completion"),
    _make_single_turn_layout("response", ("prompt",), "response"),
    _make_single_turn_layout("question", ("question",), "answer"),
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, text, ``closing``.

    Within roles and texts, these three delimiters, the ``reserved`` tokens and backslashes are escaped
    with a backslash after their first character. This prevents control token injection and is reversible.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        leading_chars = {"\\", *(token[:1] for token in self._controls)}
        if any(
            len(token) < 2 or "\\" in token or leading_chars & set(token[1:])
            for token in self._controls
        ):
            raise ValueError(
                "control strings must begin with a character that none holds later"
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.opening, self.separator, self.closing, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape all control tokens and backslashes in ``text``."""
        pattern = "|".join(map(_quote_regex, ("\\", *self._controls)))
        return F.regexp_replace(text, f"(?s)(?={pattern})(.)", r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse `escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of ``role, text`` structs."""

        def parse_turn(formatted_turn: Column) -> Column:
            role, text = (
                F.split_part(formatted_turn, F.lit(self.separator), F.lit(n))
                for n in (1, 2)
            )
            role = F.split_part(role, F.lit(self.opening), F.lit(2))
            return _turn_struct(self.unescape(role), self.unescape(text))

        return F.transform(
            F.array_remove(F.split(formatted, _quote_regex(self.closing)), ""),
            parse_turn,
        )


def normalize_turns(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Return one ``conv_id, position, role, text, layout, record_id`` row per turn in ``records``.

    Each record uses the layout whose required fields are populated and that covers the most non-null
    fields; ties go to the first layout. Fields outside that layout are ignored regardless of name.
    Raises ValueError if no layout matches the schema. Empty input returns an empty result.

    Null roles and texts become empty strings, and long texts are not truncated. Records within a
    conversation are sorted by the layout's order field, nulls last, with ties broken by role and
    text. Duplicate records produce duplicate turns.

    ``conv_id`` may be null or missing, as in most instruction data. If the layout has no order
    field, such a record is a standalone conversation and gets an arbitrary, unique ``record_id``,
    which is null otherwise. Turn-level records without a ``conv_id`` form one conversation.
    """
    schema_paths = set(_field_paths(records.schema))
    candidate_layouts = [layout for layout in layouts if layout.needed <= schema_paths]
    if not candidate_layouts:
        raise ValueError(f"no layout fits the fields {sorted(schema_paths)}")

    record = F.col("record")
    known_paths = sorted(
        schema_paths & {path for layout in candidate_layouts for path in layout.paths}
    )
    non_null_paths = F.array_compact(
        F.array(*(F.when(_has_value(record, path), path) for path in known_paths))
    )
    annotated = records.select(F.struct("*").alias("record")).withColumn(
        "filled", non_null_paths
    )
    conv_id = (
        record["conv_id"] if "conv_id" in records.columns else F.lit(None).cast("long")
    )
    annotated = annotated.withColumns(
        {"fingerprint": F.xxhash64("filled"), "conv_id": conv_id}
    )

    # Safe to collect: the number of fingerprints is bounded by the layouts' fields, not the row count.
    fingerprints = annotated.groupBy("fingerprint", "filled").agg(
        F.bool_or(F.col("conv_id").isNull())
    )
    fingerprints_by_layout = defaultdict(list)
    standalone_fingerprints = []
    for fingerprint, paths, has_null_ids in fingerprints.collect():
        best_layout = max(
            candidate_layouts,
            key=lambda layout: (
                layout.needed <= set(paths),
                len(layout.paths & set(paths)),
            ),
        )
        fingerprints_by_layout[best_layout.name].append(fingerprint)
        if has_null_ids and not best_layout.order:
            standalone_fingerprints.append(fingerprint)
    layout_cases = [
        F.when(
            F.col("fingerprint").isin(fingerprints_by_layout[layout.name]),
            _apply_layout(record, layout, schema_paths),
        )
        for layout in candidate_layouts
    ]
    layout_columns = F.inline(F.array(F.coalesce(*layout_cases)))
    if standalone_fingerprints:
        is_standalone = F.col("conv_id").isNull() & F.col("fingerprint").isin(
            standalone_fingerprints
        )
        # Materialize the generated ids, or a task retry could assign a record a different one.
        annotated = annotated.withColumn(
            "record_id", F.when(is_standalone, F.monotonically_increasing_id())
        )
        return _number_turns(
            corpus.stored(
                annotated.select(*_CONVERSATION_KEYS, layout_columns), "chat-records"
            )
        )
    mapped = annotated.select(
        "conv_id", F.lit(None).cast("long").alias("record_id"), layout_columns
    )
    return _number_turns(mapped.repartition("conv_id"))


def format_chats(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[ChatLayout] = LAYOUTS,
) -> DataFrame:
    """Render each conversation from `normalize_turns` as ``formatted`` text with ``loss_spans``.

    The spans cover only assistant text, as a zero-based ``start`` and a ``length`` in UTF-8 bytes.
    The turns are shuffled once. Each conversation becomes one row and must fit in a task's memory.
    """
    role = template.escape(F.col("role"))
    text = template.escape(F.col("text"))
    turns = normalize_turns(records, layouts).select(
        *_CONVERSATION_KEYS,
        "position",
        (F.col("role") == "assistant").alias("trained"),
        F.concat(F.lit(template.opening), role, F.lit(template.separator)).alias(
            "head"
        ),
        text.alias("body"),
    )
    formatted_turn = F.concat("head", "body", F.lit(template.closing))
    end = F.sum(F.octet_length(formatted_turn)).over(
        Window.partitionBy(_CONVERSATION_KEYS).orderBy("position")
    )
    length = F.octet_length("body")
    start = (end - len(template.closing.encode()) - length).cast("int")
    span = F.when(
        F.col("trained"), F.struct(start.alias("start"), length.alias("length"))
    )
    turns = turns.select(
        *_CONVERSATION_KEYS,
        "position",
        formatted_turn.alias("marked"),
        span.alias("span"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("position", "marked")))[
        "marked"
    ]
    return turns.groupBy(_CONVERSATION_KEYS).agg(
        F.array_join(sorted_turns, "").alias("formatted"),
        F.sort_array(F.collect_list("span")).alias("loss_spans"),
    )


def audit_chats(chats: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Compute counts and SHA-256 digests of the turns and loss-span text in formatted ``chats``."""

    def extract_loss_text(formatted_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            escaped = F.substring(formatted_bytes, span["start"] + 1, span["length"])
            return template.unescape(escaped.cast("string"))

        return F.array_join(F.transform("loss_spans", extract_span), "")

    # Pass the text as a lambda argument so it is cast to binary once rather than once per span.
    loss_text = F.transform(
        F.array(F.col("formatted").cast("binary")), extract_loss_text
    )[0]
    parsed = chats.withColumns(
        {"turns": template.parse(F.col("formatted")), "trained": loss_text}
    )
    lines = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn["role"], turn["text"])
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "formatted",
        "loss_spans",
    )


def _number_turns(mapped: DataFrame) -> DataFrame:
    """Explode the mapped records into turns and number them within each conversation."""
    record_hash = F.when(F.size("turns") > 1, F.xxhash64("turns")).alias("record")
    turns = mapped.select(
        *_CONVERSATION_KEYS, "layout", "order", record_hash, F.posexplode("turns")
    )
    sort_keys = F.asc_nulls_last("order"), "record", "pos", "col"
    position = (
        F.row_number().over(Window.partitionBy(_CONVERSATION_KEYS).orderBy(*sort_keys))
        - 1
    )
    return turns.select(
        "conv_id", position.alias("position"), "col.*", "layout", "record_id"
    )


def _field_paths(data_type: DataType, path: str = "") -> Iterator[str]:
    """Yield the paths of a schema's leaf fields, such as ``messages[].role``."""
    if isinstance(data_type, StructType):
        for struct_field in data_type:
            child_path = f"{path}.{struct_field.name}" if path else struct_field.name
            yield from _field_paths(struct_field.dataType, child_path)
    elif isinstance(data_type, ArrayType):
        yield from _field_paths(data_type.elementType, f"{path}[]")
    else:
        yield path


def _extract_path(parent: Column, path: str) -> Column:
    """Extract the value at ``path`` as a string, preserving any array nesting along the path."""
    head, _, rest = path.partition("[].")
    value = reduce(getitem, head.split("."), parent)
    return (
        F.transform(value, lambda element: _extract_path(element, rest))
        if rest
        else value.cast("string")
    )


def _has_value(parent: Column, path: str) -> Column:
    head, _, rest = path.partition("[].")
    value = reduce(getitem, head.split("."), parent)
    return (
        F.exists(value, lambda element: _has_value(element, rest))
        if rest
        else value.isNotNull()
    )


def _apply_layout(record: Column, layout: ChatLayout, schema_paths: set[str]) -> Column:
    sort_key = (
        _extract_path(record, layout.order)
        if layout.order in schema_paths
        else F.lit(None)
    )
    return F.struct(
        F.lit(layout.name).alias("layout"),
        sort_key.try_cast("decimal(38,9)").alias("order"),
        F.concat(
            *(mapping.turns(record, schema_paths) for mapping in layout.parts)
        ).alias("turns"),
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"
