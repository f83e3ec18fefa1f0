import hashlib
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetvitals.llm.chat import (
    INSTRUCT,
    ChatFormat,
    format_conversations,
    summarize_formatted_conversations,
    unescape,
)
from fleetvitals.llm.templates import (
    Constant,
    TemplateError,
    compile_template,
    fold,
    parse,
)
from tests.llm.corpus import to_multiset, make_dataframe, prose

TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)

# All chat turns in this file are synthetic test data.
MESSAGES = [("user", " Hi "), ("assistant", "Hello"), ("tool", "42")]
JSON = '{"call": {"id": 1}}'
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from(
        [*INSTRUCT.control_strings, "\\", "[", "<", "/s>", "[IN", "ST]", "a", "\n"]
    )
).map("".join)


def render(source, **constants):
    segments = compile_template(source, constants, str)(MESSAGES)
    return "".join(f"«{text}»" if masked else text for text, masked in segments)


def loop(body):
    return "{% for message in messages %}" + body + "{% endfor %}"


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        (loop("{{ loop.index }}{{ '.' if loop.last else ',' }}"), "1,2,3."),
        (
            loop("{{ upper(message.role) + ':' + trim(message.content) }} "),
            "USER:Hi ASSISTANT:Hello TOOL:42 ",
        ),
        (
            loop(
                "{% if loop.first %}a{% elif message.role in ['tool'] %}b{% else %}c{% endif %}"
            ),
            "acb",
        ),
        (loop("{% if not loop.first and loop.index < 3 or False %}x{% endif %}"), "x"),
        (
            loop("{% generation %}{{ message.role }}{% endgeneration %};"),
            "«user»;«assistant»;«tool»;",
        ),
        ("a  {#- note -#}\n b {{ 'c' }} d", "ab c d"),
        ("a{# it's off: {% if x %}{{ y }} #}b", "ab"),
        (
            """{{ '{"call": {"id": 1}}' }}{% if "%}" %}{{ '\\'}}' }}{% endif %}""",
            JSON + "'}}",
        ),
    ],
)
def test_renders_supported_template_syntax(source, expected):
    assert render(source) == expected


def test_chunked_rendering_matches_full_rendering():
    renderer = compile_template(
        "<" + loop("{{ loop.index }}{{ loop.last }}") + ">", {}, str
    )
    chunks = [renderer(MESSAGES[n : n + 1], before=n, more=n < 2) for n in range(3)]
    assert [segment for chunk in chunks for segment in chunk] == list(
        renderer(MESSAGES)
    )


def test_message_independent_expressions_are_constant_folded():
    source = (
        "{{ bos + upper('x') }}{% if short and 1 < 2 %}-{% else %}"
        + loop("y")
        + "{% endif %}!"
    )
    assert fold(parse(source, {"bos": "<s>", "short": True})) == Constant("<s>X-!")


@pytest.mark.parametrize(
    "source",
    [
        "{{ __import__('os') }}",
        "{{ ''.__class__ }}",
        "{{ 'a' %}",
        "{# never closed {{ 'a' }}",
        "{{ 'a' * 9999999999 }}",
        "{{ [x for x in 'ab'] }}",
        "{{ message.role }}",
        "{{ unknown }}",
        "{{ 1 + }}",
        "{{ 'open'",
        "{% if 1 %}",
        "{% endif %}",
        "{% %}",
        "{% include 'other' %}",
        loop("{{ message.content.format }}"),
        loop(loop("")),
    ],
)
def test_rejects_invalid_or_unsupported_syntax(source):
    with pytest.raises(TemplateError):
        render(source)


@given(st.lists(ADVERSARIAL_TEXTS, min_size=2, max_size=2))
def test_escaping_prevents_control_string_injection_across_messages(texts):
    content_only_format = ChatFormat(
        loop("{{ message.content }}"), INSTRUCT.control_strings
    )
    segments = [
        text
        for text, _ in content_only_format.compile()(("user", text) for text in texts)
    ]
    assert not any(control in "".join(segments) for control in INSTRUCT.control_strings)
    assert list(map(unescape, segments)) == texts


def test_formats_text_with_loss_spans(spark):
    turns = make_dataframe(
        spark, [(1, 1, "assistant", "é</s>"), (1, 0, "user", "[INST]")], TURN_SCHEMA
    )
    (row,) = format_conversations(turns).collect()
    assert row.text == r"<s>[INST][\INST][/INST][REPLY]é<\/s></s>"
    assert [row.text[start:end] for start, end in row.loss_spans] == [r"é<\/s>"]


def compute_expected_summaries(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


def test_round_trip_preserves_edge_case_rows_and_long_conversation(spark):
    rows = [
        (1, n, ("user", "assistant")[n % 2], prose(n, 5) + "</s>\\")
        for n in range(3000)
    ]
    rows += [
        (None, None, None, None),
        (2, None, "assistant", "last"),
        (2, 0, "system", ""),
        (2, 1, "[/ROLE]tool", "[/TURN]<"),
        *[(2, 1, "assistant", "twice")] * 2,
        (2, 2, "assistant", None),
        (3, 0, "assistant", prose(0, 200_000)),
    ]
    turns = make_dataframe(spark, rows, TURN_SCHEMA, clashing=True)
    parts = format_conversations(turns, block_turns=700, part_chars=1000)
    long_conv_parts = sorted(parts.filter("conv_id = 1").collect())
    assert (
        len(long_conv_parts) > 100 and len({row.block for row in long_conv_parts}) == 5
    )
    (unsplit_row,) = format_conversations(turns.filter("conv_id = 1")).collect()
    assert unsplit_row.is_whole and unsplit_row.text == "".join(
        row.text for row in long_conv_parts
    )
    assert to_multiset(
        row[:5] for row in summarize_formatted_conversations(parts).collect()
    ) == to_multiset(compute_expected_summaries(rows))


def test_handles_empty_input(spark):
    assert (
        summarize_formatted_conversations(
            format_conversations(make_dataframe(spark, [], TURN_SCHEMA))
        ).collect()
        == []
    )
