"""Normalize chat records with different layouts into canonical turns.

A record is a JSON string. Its *field paths* identify all nested fields, e.g. ``messages[].role``,
and their hash is its schema *fingerprint*. Each new fingerprint is matched to the first
:class:`ChatLayout` whose required paths are all present, and that layout is used to parse every
record with the fingerprint. To support another source, declare a new layout.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from typing import Any, NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from footfall.llm.columns import pack_columns, unpack_columns
from footfall.llm.tasks import map_texts

_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
_MATCH_TYPE = pa.struct(
    {"fingerprint": pa.string(), "layout": pa.string(), "turns": _TURNS_TYPE}
)


class FieldTurnSpec(NamedTuple):
    """Builds one fixed-role turn by joining the texts at ``paths``, or no turn if all are null."""

    role: str
    paths: Sequence[str]

    def turns(self, record: Any) -> Iterator[tuple[str, str]]:
        if texts := [
            text for path in self.paths for text in _get_texts_at_paths(record, path)
        ]:
            yield self.role, "\n\n".join(filter(None, texts))


class MessageTurnSpec(NamedTuple):
    """Builds one turn per object at the path ``each``, or from the record if the path is empty.

    ``role`` and ``text`` are paths relative to that object. Null values become empty strings.
    """

    each: str
    role: str
    text: str
    role_names: Mapping[str, str] = {}

    def turns(self, record: Any) -> Iterator[tuple[str, str]]:
        for message in _get_values_at_path(record, self.each):
            role = "".join(_get_texts_at_paths(message, self.role))
            yield self.role_names.get(role, role), "".join(
                _get_texts_at_paths(message, self.text)
            )


class ChatLayout(NamedTuple):
    """A record layout: the ``required`` field paths, and the ``parts`` that extract its turns."""

    name: str
    required: Sequence[str]
    parts: Sequence[FieldTurnSpec | MessageTurnSpec]


def _prompt_response_layout(
    name: str, prompt_paths: Sequence[str], response_path: str
) -> ChatLayout:
    parts = [
        _SYSTEM_TURN,
        FieldTurnSpec("user", prompt_paths),
        FieldTurnSpec("assistant", [response_path]),
    ]
    return ChatLayout(name, [prompt_paths[0], response_path], parts)


_SYSTEM_TURN = FieldTurnSpec("system", ["system", "system_prompt"])
_ROLE_ALIASES = {"human": "user", "gpt": "assistant"}

# Common layouts of public chat and instruction datasets, most specific first.
LAYOUTS = (
    ChatLayout(
        "content_parts",
        ["messages[].role", "messages[].content[].text"],
        [_SYSTEM_TURN, MessageTurnSpec("messages[]", "role", "content|content[].text")],
    ),
    ChatLayout(
        "messages",
        ["messages[].role", "messages[].content"],
        [_SYSTEM_TURN, MessageTurnSpec("messages[]", "role", "content")],
    ),
    ChatLayout(
        "speakers",
        ["conversations[].from", "conversations[].value"],
        [
            _SYSTEM_TURN,
            MessageTurnSpec("conversations[]", "from", "value", _ROLE_ALIASES),
        ],
    ),
    _prompt_response_layout("instruction_output", ["instruction", "input"], "output"),
    _prompt_response_layout(
        "instruction_response", ["instruction", "context"], "response"
    ),
    _prompt_response_layout("prompt_completion", ["prompt"], "completion"),
    _prompt_response_layout("prompt_response", ["prompt"], "response"),
    _prompt_response_layout("question_answer", ["question"], "answer"),
    ChatLayout("turn", ["role", "text"], [MessageTurnSpec("", "role", "text")]),
)


def match_layouts(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` columns derived from the JSON ``record``.

    Unmatched records get only a fingerprint, so counting them by fingerprint shows which layout
    to add next. All three columns are null for null, empty or malformed records.
    """

    def match_batch(texts: pa.Array) -> pa.Array:
        layout_cache: dict[str, ChatLayout | None] = {}
        return pa.array(
            [_match_record(text, layouts, layout_cache) for text in texts.to_pylist()],
            _MATCH_TYPE,
        )

    matches = map_texts(
        "record", match_batch, from_arrow_type(_MATCH_TYPE).simpleString()
    )
    packed_df = pack_columns(records, match=matches)
    return unpack_columns(
        packed_df,
        **{field.name: packed_df["match"][field.name] for field in _MATCH_TYPE},
    )


def to_canonical_turns(matched_df: DataFrame) -> DataFrame:
    """Explode :func:`match_layouts` output into ``conv_id, position, step, role, text`` turn rows.

    A conversation may span several records, ordered by ``position``; ``step`` is the turn's index
    within its record. Records without turns produce no rows.
    """
    turns = matched_df.select(
        "conv_id", "position", F.posexplode("turns").alias("step", "turn")
    )
    return turns.select("conv_id", "position", "step", "turn.*")


def field_paths(node: Any, path: str = "") -> set[str]:
    """Return the paths of all nested fields in a JSON value, regardless of value or order."""
    if isinstance(node, list):
        return set().union(*(field_paths(item, f"{path}[]") for item in node))
    if not isinstance(node, dict):
        return set()
    children = {f"{path}.{key}" if path else key: value for key, value in node.items()}
    return set(children).union(
        *(field_paths(value, child_path) for child_path, value in children.items())
    )


def _match_record(
    text: str, layouts: Sequence[ChatLayout], layout_cache: dict[str, ChatLayout | None]
) -> tuple:
    try:
        record = json.loads(text)
        paths = field_paths(record)
    except (ValueError, RecursionError):
        return None, None, None
    fingerprint = xxhash.xxh3_64_hexdigest(json.dumps(sorted(paths)).encode())
    if fingerprint not in layout_cache:
        matching_layouts = (
            layout for layout in layouts if paths.issuperset(layout.required)
        )
        layout_cache[fingerprint] = next(matching_layouts, None)
    if (layout := layout_cache[fingerprint]) is None:
        return fingerprint, None, None
    return (
        fingerprint,
        layout.name,
        [turn for part in layout.parts for turn in part.turns(record)],
    )


def _get_values_at_path(node: Any, path: str) -> list:
    values = [node]
    for segment in filter(None, path.split(".")):
        values = [
            value.get(segment.removesuffix("[]"))
            for value in values
            if isinstance(value, dict)
        ]
        if segment.endswith("[]"):
            values = [
                item for value in values if isinstance(value, list) for item in value
            ]
    return [value for value in values if value is not None]


def _get_texts_at_paths(node: Any, paths: str) -> Iterator[str]:
    """Yield the scalars at ``|``-separated paths as strings. Unpaired surrogates become ``?``."""
    for value in (
        value for path in paths.split("|") for value in _get_values_at_path(node, path)
    ):
        if isinstance(value, str):
            yield value.encode(errors="replace").decode()
        elif not isinstance(value, (dict, list)):
            yield json.dumps(value)
