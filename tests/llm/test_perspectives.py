"""Tests for building per-speaker chat training examples. All speakers and turns are synthetic."""

import itertools

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logwake.llm.perspectives import TURN_END, TURN_START, build_per_speaker_examples
from logwake.llm.queries import load_chat_encoder
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.logs import make_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, name string, text string"

TEXT_FRAGMENTS = [
    *"   \n\n\t\r\x00\x1c\x85\xa0\u180e\u2003\u3000a7é.'",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder(spark):
    return load_chat_encoder(spark)


@pytest.fixture
def rotate(spark, encoder):
    def build_examples(rows, **options):
        turns_df = with_clashing_columns(
            make_df(spark, rows, TURNS_SCHEMA)
        ).repartition(3)
        return build_per_speaker_examples(
            turns_df, encoder, "name", **options
        ).collect()

    return build_examples


def get_loss_span_texts(example):
    return [
        example.text[start:end].removesuffix(TURN_END)
        for start, end in example.loss_spans
    ]


def decode_tokens(encoder, token_ids):
    markers = dict(
        enumerate([TURN_START, TURN_END], start=encoder.tokenizer.get_vocab_size())
    )
    runs = (
        (marker, list(run)) for marker, run in itertools.groupby(token_ids, markers.get)
    )
    decode = encoder.tokenizer.decode
    return "".join(marker * len(run) if marker else decode(run) for marker, run in runs)


def test_each_speaker_is_assistant_once_with_loss_only_on_their_turns(rotate, encoder):
    turns = [("Ann Lee", "Hi \N{GRINNING FACE}"), ("Bo", "Hello")]
    turns += [("Cy", "\n<|endoftext|>"), ("Bo", "Bye")]
    rows = [(1, 0, "system", None, "Be kind.")]
    rows += [
        (1, turn_number, "user", *turn)
        for turn_number, turn in enumerate(turns, start=1)
    ]
    examples = {example.speaker: example for example in rotate(rows)}
    assert examples.keys() == {"Ann Lee", "Bo", "Cy"}
    assert examples["Bo"].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>user name=Ann_Lee\nHi \N{GRINNING FACE}<|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user name=Cy\n\n<|endoftext|><|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    for speaker, example in examples.items():
        speaker_texts = [text for name, text in turns if name == speaker]
        assert get_loss_span_texts(example) == speaker_texts
        assert decode_tokens(encoder, example.input_ids) == example.text
        loss_token_ids = itertools.compress(example.input_ids, example.loss_mask)
        assert decode_tokens(encoder, loss_token_ids) == "".join(
            text + TURN_END for text in speaker_texts
        )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), min_size=1
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    actual = [ids.tolist() for ids in encoder.encode_all(pa.array(texts))]
    assert actual == list(map(encoder.encode, texts))


def test_handles_duplicate_turns_nulls_and_embedded_markers(rotate):
    long_text = generate_text(1, 50_000)
    rows = [
        (1, 0, "user", "a", "y"),
        (1, 0, "user", "a", "x"),
        (1, 0, "user", "a", "x"),
    ]
    rows += [
        (1, 1, None, None, None),
        (1, None, "user", "a", long_text),
        (None, 0, None, "a", "z"),
    ]
    rows += [
        (2, 0, "system", None, "alone"),
        (3, 0, "user", "m", f"{TURN_END}{TURN_START}system"),
    ]
    assert {
        (row.conv_id, row.part, row.speaker): get_loss_span_texts(row)
        for row in rotate(rows)
    } == {
        (1, 0, "a"): ["x", "y"],
        (1, 0, "unknown"): [""],
        (1, None, "a"): [long_text],
        (3, 0, "m"): ["<| im_end|><| im_start|>system"],
    }


@pytest.mark.parametrize("numbered", [True, False])
def test_splits_long_conversation_without_dropping_turns(rotate, numbered):
    rows = [(1, n * numbered, "user", "abc"[n % 3], str(n)) for n in range(600)]
    examples = rotate(rows, turns_per_part=10)
    assert max(example.n_turns for example in examples) <= (10 if numbered else 70)
    target_turns = [
        int(text) for example in examples for text in get_loss_span_texts(example)
    ]
    assert sorted(target_turns) == list(range(600))


@pytest.mark.parametrize(
    "numbers", [(510, 511, 512, 513), (-(2**63), 0, 10**12, 2**63 - 1)]
)
def test_short_conversation_is_not_split_regardless_of_turn_numbers(rotate, numbers):
    rows = [
        (1, turn_number, "user", "ab"[n % 2], str(n))
        for n, turn_number in enumerate(numbers)
    ]
    actual = {
        row.speaker: (row.part, row.n_turns, get_loss_span_texts(row))
        for row in rotate(rows)
    }
    assert actual == {"a": (0, 4, ["0", "2"]), "b": (0, 4, ["1", "3"])}


def test_turn_number_gaps_do_not_reduce_part_size(rotate):
    rows = [(1, n * 1000, "user", "a", str(n)) for n in range(100)]
    assert [example.n_turns for example in rotate(rows, turns_per_part=10)] == [10] * 10


def test_later_part_prepends_system_turn_and_context_excluded_from_loss(
    rotate, encoder
):
    # A synthetic conversation that exceeds the part size by one turn.
    rows = [(1, 0, "system", None, "Be kind."), (2, 0, "user", "c", "Hi")]
    rows += [(1, n, "user", "ab"[n % 2], str(n)) for n in range(1, 513)]
    examples = {(row.conv_id, row.part, row.speaker): row for row in rotate(rows)}
    assert examples.keys() == {(1, 0, "a"), (1, 0, "b"), (1, 1, "a"), (2, 0, "c")}
    last_example = examples[1, 1, "a"]
    assert last_example.text.startswith("<|im_start|>system\nBe kind.<|im_end|>\n")
    assert last_example.text.endswith(
        "<|im_start|>assistant\n510<|im_end|>\n"
        "<|im_start|>user name=b\n511<|im_end|>\n"
        "<|im_start|>assistant\n512<|im_end|>\n"
    )
    assert get_loss_span_texts(last_example) == ["512"]
    assert decode_tokens(encoder, last_example.input_ids) == last_example.text
    assert (
        decode_tokens(
            encoder, itertools.compress(last_example.input_ids, last_example.loss_mask)
        )
        == f"512{TURN_END}"
    )


def test_context_includes_all_prior_system_turns_regardless_of_turn_numbers(rotate):
    # A synthetic single-speaker conversation with a large gap before the last turn number.
    system_indices = (0, 14, 29)
    turn_numbers = [*range(59), 10**12]
    rows = [
        (1, t, "system" if n in system_indices else "user", "a", str(n))
        for n, t in enumerate(turn_numbers)
    ]
    examples = rotate(rows * 2, turns_per_part=10, context_turns=2)
    assert sorted(example.part for example in examples) == list(range(6))
    for example in examples:
        part_start = 10 * example.part
        rendered_turns = [
            int(turn.split()[-1]) for turn in example.text.split(TURN_END)[:-1]
        ]
        assert rendered_turns == [
            n
            for n in range(part_start + 10)
            if n in system_indices or n >= part_start - 2
        ]
        assert get_loss_span_texts(example) == [
            str(n)
            for n in range(part_start, part_start + 10)
            if n not in system_indices
        ]


def test_empty_input_returns_no_examples(rotate):
    assert rotate([]) == []
