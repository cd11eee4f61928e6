"""Tests for chat formatting. All chat turns defined here are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetbeat.llm import queries
from fleetbeat.llm.chat_audit import compute_conversation_digests
from fleetbeat.llm.chat_format import ChatTemplate, ChatTokenizer, format_conversations
from fleetbeat.llm.inputs import read_table, tokenizer_file
from tests.llm.brute_force import sha256
from tests.llm.corpora import generate_prose, with_conflicting_columns
from tests.support import create_df, collect_sorted

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")
FRAGMENTS = [
    "</s>",
    "<s>",
    "[INST]",
    "[/INST]",
    "[TEXT]",
    "<|endoftext|>",
    "INST]",
    *"[<\\ \n𠮷a",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
ROLES = st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXT


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return tokenizer_file(queries.CHAT_VOCABULARY)


@pytest.fixture(scope="module")
def tokenizer(vocabulary) -> ChatTokenizer:
    return ChatTokenizer(Tokenizer.from_file(vocabulary).to_str())


def compute_digest(conv_id, turns: list[tuple[str, str]]) -> tuple:
    loss_text = "".join(text for role, text in turns if role == "assistant")
    serialized_turns = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        conv_id,
        len(turns),
        sha256(serialized_turns),
        len(loss_text),
        sha256(loss_text),
    )


@given(turns=st.lists(st.tuples(ROLES, ADVERSARIAL_TEXT), min_size=1, max_size=5))
@settings(deadline=None)
def test_adversarial_text_cannot_inject_turns_or_shift_loss_mask(tokenizer, turns):
    encoded = tokenizer.encode(turns, ["assistant"])
    ids = encoded["input_ids"].tolist()
    mask = encoded["loss_mask"].tolist()
    assert tokenizer.template.parse(encoded["text"]) == turns
    assert tokenizer.tokenizer.decode(ids, skip_special_tokens=False) == encoded["text"]
    assistant_texts = [text for role, text in turns if role == "assistant" and text]
    assert (
        tokenizer.loss_texts(encoded["input_ids"], encoded["loss_mask"])
        == assistant_texts
    )
    special_tokens = tokenizer.tokenizer.get_added_tokens_decoder()
    assert not any(
        is_loss_token and token in special_tokens
        for token, is_loss_token in zip(ids, mask)
    )


def test_only_control_strings_are_escaped():
    text, spans = ChatTemplate().render(
        [("user", "a\\b [x] </s>"), ("assistant", "[INST]")]
    )
    assert text == "<s>[INST]a\\b [x] <\\/s>[/INST][ANSWER][\\INST]</s>"
    assert [text[start:end] for start, end in spans] == ["a\\b [x] <\\/s>", "[\\INST]"]
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate({"user": ("<<u>>", "<</u>>")})


def test_sample_conversations_round_trip(spark, sample_dir):
    turns_df = read_table(spark, sample_dir, "conversations")
    expected = {}
    for conv_id, _, *turn in collect_sorted(turns_df):
        expected.setdefault(conv_id, []).append(turn)
    assert collect_sorted(
        queries.format_and_audit_chats(turns_df), *DIGEST_COLUMNS
    ) == [compute_digest(*c) for c in expected.items()]


def test_edge_case_rows_are_ordered_deterministically(spark):
    long_text = generate_prose(200_000, seed=1)
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, None, None),
    ]
    rows += [(2, 5, "assistant", "twice")] * 2 + [(None, 0, "assistant", long_text)]
    turns_df = with_conflicting_columns(
        create_df(spark, rows, TURNS_SCHEMA), "section size part whole"
    )
    assert collect_sorted(
        queries.format_and_audit_chats(turns_df), *DIGEST_COLUMNS
    ) == [
        compute_digest(None, [("assistant", long_text)]),
        compute_digest(1, [("", ""), ("user", "a"), ("user", "b"), ("user", "last")]),
        compute_digest(2, [("assistant", "twice")] * 2),
    ]
    assert queries.format_and_audit_chats(turns_df.limit(0)).isEmpty()


def test_large_conversation_is_split_across_tasks_without_data_loss(spark, vocabulary):
    turns = [("assistant", f"turn {i:04}") for i in range(2000)]
    rows = [(7, min(i, 1500), *turn) for i, turn in enumerate(turns)]
    formatted_df = format_conversations(
        create_df(spark, rows, TURNS_SCHEMA), vocabulary, part_bytes=4000
    )
    stats_df = formatted_df.selectExpr(
        "count(DISTINCT shiftright(part, 32))", "max(length(text))"
    )
    num_sections, max_length = stats_df.first()
    assert num_sections > 10 and max_length <= 4000
    assert collect_sorted(
        compute_conversation_digests(formatted_df, vocabulary), *DIGEST_COLUMNS
    ) == [compute_digest(7, turns)]
