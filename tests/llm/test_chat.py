"""Round-trip tests for chat template rendering. All turns are synthetic."""

import random
from hashlib import sha256

import pytest

from civiclake.llm.chat import ChatTemplate, audit_conversations, format_conversations
from civiclake.session import create_small_df
from tests.llm.corpora import sort_rows, generate_text, with_conflicting_columns


def make_conversations_df(spark, rows):
    df = create_small_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return with_conflicting_columns(df.repartition(3))


@pytest.mark.parametrize(
    "controls",
    [("### ", ": ", "</turn>", "\n"), ("<|im_start|>", "\n", "<|im_end|>", "")],
)
def test_content_with_control_tokens_round_trips(controls):
    template = ChatTemplate(*controls)
    rng = random.Random(0)
    fragments = [*controls, "\\", "\\", "#", ":", "<", " ", "User", "user", "ß"]
    for _ in range(1000):
        fields = ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(6)]
        turns = list(zip(fields[::2], fields[1::2], strict=True))
        rendered = [template.render(role, text) for role, text in turns]
        assert template.parse("".join(map("".join, rendered))) == turns
        assert [template.text.unescape(text) for _, text, _ in rendered] == fields[1::2]


def test_only_conflicting_content_is_escaped():
    template = ChatTemplate()
    assert (
        "".join(template.render("user", "C:\\dir\\"))
        == "### User: C:\\dir\\\\</turn>\n"
    )
    assert (
        template.render("user", r"\frac{1}{2} \\ # a: b")[1] == r"\frac{1}{2} \\ # a: b"
    )
    assert template.render("user", r"\### A: </turn>")[1] == r"\\\### A: \</turn>"
    assert (
        template.parse("### User: a ### b</turn>\n")
        is template.parse("### User: a")
        is None
    )


def test_loss_spans_cover_only_assistant_text(spark):
    rows = [(1, 1, "assistant", "😀 Hi"), (1, 0, "user", "Hello")]
    (row,) = format_conversations(make_conversations_df(spark, rows)).collect()
    assert row.text == "### User: Hello</turn>\n### Assistant: 😀 Hi</turn>\n"
    assert [row.text[start:end] for start, end in row.loss_spans] == ["😀 Hi"]


@pytest.mark.parametrize("shape", [{}, {"turns_per_section": 7, "part_chars": 60}])
def test_digests_match_source_regardless_of_chunking(spark, shape):
    conversations = {
        1: [
            (n, ("user", "assistant")[n % 2], f"</turn> {n}\\") for n in range(-20, 300)
        ],
        2: [
            (0, None, "no role"),
            (1, "assistant", "a tie"),
            (1, "assistant", "a tie"),
            (1, "user", "a tie"),
            (2, "assistant", None),
            (3, "assistant", generate_text(1, 300_000)),
            (None, "user", "no number"),
        ],
        3: [(0, "user", "short"), (1, "assistant", "</turn>")],
        4: [(0, "user", "short"), (5000, "assistant", "far on")],
        5: [(5000, "assistant", "no beginning")],
        6: [(0, "user", "short"), (None, "assistant", "no number")],
        7: [(0, "user", "longer than a part " * 4), (1, "assistant", "short")],
        None: [(0, "system", "no conversation")],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    parts_df = format_conversations(make_conversations_df(spark, rows[::-1]), **shape)
    audits = {row.conv_id: row for row in audit_conversations(parts_df).collect()}
    assert audits.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assistant_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        assert audits[conv_id][1:5] == (
            len(turns),
            digests[0],
            len(assistant_text),
            digests[1],
        )


def test_is_whole_only_for_single_part_conversations(spark):
    turns = {1: [0, 1], 2: [0, 7], 3: [-7, 0], 4: [0, None], 5: range(5), None: [0]}
    rows = [
        (conv_id, n, "user", "Hi")
        for conv_id, numbers in turns.items()
        for n in numbers
    ]
    parts_df = format_conversations(
        make_conversations_df(spark, rows), turns_per_section=7, part_chars=60
    )
    assert sort_rows(parts_df.filter("is_whole").select("conv_id").collect()) == [
        (1,),
        (None,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_conversations(
            format_conversations(make_conversations_df(spark, []))
        ).collect()
        == []
    )
