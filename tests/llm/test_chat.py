"""All chat turns in these tests are synthetic."""

import json
import random

from pyspark.sql import functions as F

from footfall.llm.chat_layouts import (
    LAYOUTS,
    FieldTurnSpec,
    ChatLayout,
    to_canonical_turns,
    match_layouts,
)
from footfall.llm.chat_template import (
    CONTROL_STRINGS,
    escape_control_strings,
    format_conversations,
    extract_loss_texts,
    parse_turns,
)
from footfall.sources.formats import create_literal_table
from tests.llm.corpus import assert_columns_preserved, with_conflicting_columns

TURNS_SCHEMA = "conv_id BIGINT, position BIGINT, step INT, role STRING, text STRING"
SAMPLE_TURNS = [("user", "Hi?"), ("assistant", "Yes.")]


def create_records_df(spark, texts):
    rows = [(conv_id, 0, text) for conv_id, text in enumerate(texts)]
    schema = "conv_id BIGINT, position BIGINT, record STRING"
    return with_conflicting_columns(create_literal_table(spark, rows, schema))


def round_trip_conversations(spark, turns, **options) -> dict:
    """Format the turns and return ``{conv_id: (parsed turns, loss texts, segment lengths)}``."""
    turns_df = with_conflicting_columns(
        create_literal_table(spark, turns, TURNS_SCHEMA)
    )
    segments_df = format_conversations(turns_df, **options).orderBy("segment")
    columns = (
        parse_turns("formatted"),
        extract_loss_texts("formatted", "loss_spans"),
        F.length("formatted"),
    )
    conversations = {}
    for conv_id, parsed, loss_texts, length in segments_df.select(
        "conv_id", *columns
    ).collect():
        accumulators = conversations.setdefault(conv_id, ([], [], []))
        for acc, values in zip(
            accumulators, (map(tuple, parsed), loss_texts, [length])
        ):
            acc.extend(values)
    return conversations


def test_each_layout_normalizes_to_canonical_turns(spark):
    messages = [{"role": role, "content": text} for role, text in SAMPLE_TURNS]
    multipart_message = {
        "role": "user",
        "content": [{"text": "Hi"}, {"image": "x"}, {"text": "?"}],
    }
    speakers = [{"from": "human", "value": "Hi?"}, {"from": "gpt", "value": "Yes."}]
    cases = [
        ({"messages": messages, "meta": {"id": 1}}, "messages", SAMPLE_TURNS),
        ({"messages": [multipart_message, messages[1]]}, "content_parts", SAMPLE_TURNS),
        (
            {"system": "Be.", "conversations": speakers},
            "speakers",
            [("system", "Be."), *SAMPLE_TURNS],
        ),
        (
            {"instruction": "Hi?", "input": "", "output": "Yes."},
            "instruction_output",
            SAMPLE_TURNS,
        ),
        (
            {"instruction": "Add.", "context": "1 1", "response": 2},
            "instruction_response",
            [("user", "Add.\n\n1 1"), ("assistant", "2")],
        ),
        ({"prompt": "Hi?", "completion": None}, "prompt_completion", SAMPLE_TURNS[:1]),
        ({"question": "Hi\ud800", "answer": "Yes."}, "question_answer", SAMPLE_TURNS),
        ({"role": None, "text": None}, "turn", [("", "")]),
    ]
    matched_df = match_layouts(
        create_records_df(spark, [json.dumps(record) for record, *_ in cases])
    )
    actual = [
        (row.layout, list(map(tuple, row.turns)))
        for row in sorted(matched_df.collect())
    ]
    assert actual == [(layout, turns) for _, layout, turns in cases]
    assert to_canonical_turns(matched_df).count() == sum(
        len(turns) for *_, turns in cases
    )
    assert_columns_preserved(matched_df)


def test_fingerprints_depend_only_on_json_paths_and_custom_layouts_match(spark):
    texts = [
        '{"q": {"t": "Hi?"}, "a": "Yes."}',
        '{"a": null, "q": {"t": 1}}',
        '{"t": 1, "a": 2}',
    ]
    malformed = [None, "", "{", "[" * 100_000]
    records_df = create_records_df(spark, texts + malformed)
    rows = sorted(match_layouts(records_df).collect())
    assert rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint
    assert [row.fingerprint for row in rows[3:]] == [None] * 4
    assert {(row.layout, row.turns) for row in rows} == {(None, None)}

    custom_layout = ChatLayout(
        "own",
        ["q.t", "a"],
        [FieldTurnSpec("user", ["q.t"]), FieldTurnSpec("assistant", ["a"])],
    )
    first_row = min(match_layouts(records_df, [*LAYOUTS, custom_layout]).collect())
    assert list(map(tuple, first_row.turns)) == SAMPLE_TURNS


def test_template_delimits_turns_and_loss_spans_cover_assistant_text(spark):
    turns = [(1, 0, 1, "assistant", "</s>[INST] ok"), (1, 0, 0, "user", "😀\\")]
    row = format_conversations(create_literal_table(spark, turns, TURNS_SCHEMA)).first()
    assert (
        row.formatted == "<|user|>\n😀\\\\</s>\n<|assistant|>\n<\\/s>[\\INST] ok</s>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "<\\/s>[\\INST] ok"
    ]


def test_adversarial_roles_and_texts_round_trip(spark):
    rng = random.Random(0)
    fragments = [*CONTROL_STRINGS, *"\\\\<|[>/s\n$😀 ", "</s>\n", "|>\n"]

    def random_string() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    turns = [
        (n % 50, n, 0, rng.choice(["assistant", random_string()]), random_string())
        for n in range(4000)
    ]
    for conv_id, (parsed, loss_texts, _) in round_trip_conversations(
        spark, turns
    ).items():
        expected = [
            (role, text)
            for turn_conv_id, _, _, role, text in turns
            if turn_conv_id == conv_id
        ]
        assert parsed == expected
        assert loss_texts == [text for role, text in expected if role == "assistant"]
    escaped = (
        create_literal_table(spark, turns, TURNS_SCHEMA)
        .select(escape_control_strings("text"))
        .collect()
    )
    assert not any(
        control_string in text
        for (text,) in escaped
        for control_string in CONTROL_STRINGS
    )


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    long_text = "long " * 300_000
    turns = [
        (None, None, 0, "user", "last"),
        (None, 1, 0, "user", "b"),
        (None, 1, 0, "user", "a"),
        (None, 1, 0, "user", "a"),
        (None, -5000, None, None, None),
        (2, 0, 0, "assistant", long_text),
    ]
    conversations = round_trip_conversations(spark, turns)
    assert conversations[None][0] == [
        ("", ""),
        *(("user", text) for text in ("a", "a", "b", "last")),
    ]
    assert conversations[2][1] == [long_text]
    assert (
        format_conversations(
            to_canonical_turns(match_layouts(create_records_df(spark, [])))
        ).count()
        == 0
    )


def test_long_conversation_is_split_into_bounded_segments(spark):
    turns = [(1, n // 3, 0, "assistant", f"{n:06}") for n in range(30_000)]
    _, loss_texts, lengths = round_trip_conversations(
        spark, turns, segment_chars=10_000
    )[1]
    assert loss_texts == [text for *_, text in turns]
    assert max(lengths) < 10_030
