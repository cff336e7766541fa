"""Tests for byte-pair encoding against the ``tokenizers`` library and sequentially applied merges."""

import json
import os
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from furrow.llm.backtracking import BacktrackingEncoder, build_merge_tables
from furrow.llm.bpe import BytePairEncoding
from furrow.llm.queries import token_round_trip
from furrow.llm.vocabulary import Codec, load_vocabulary
from tests.comparing import collect_sorted
from tests.llm import plain

EDGE_CASE_TOKENS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "'s",
    "'LL",
]
EDGE_CASE_TOKENS += ["ΟΔΟΣ", "İ", "ẞ", ".", ",", "..."]
EDGE_CASE_TOKENS += [
    "é",
    "́",
    "한",
    "🌱",
    "½",
    "12",
    "the",
    "ing",
    "aaaa",
    "!!",
    "\0",
    "\x1c",
    "«",
]
EDGE_CASE_TOKENS += [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\x0b",
    "\x85",
    "\xa0",
    " ",
    " ",
    "　",
]
TEXT = st.lists(
    st.sampled_from(EDGE_CASE_TOKENS) | st.text(max_size=3), max_size=25
).map("".join)


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request) -> tuple[Codec, Tokenizer]:
    path = get_tokenizer_path(request.param)
    return Codec(**load_vocabulary(path)), Tokenizer.from_file(path)


@given(texts=st.lists(TEXT, max_size=4))
@settings(deadline=None, max_examples=300)
def test_edge_case_texts_match_reference(both, texts):
    codec, reference = both
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == reference.decode_batch(expected, False)


def test_first_1024_code_points_match_reference(both):
    codec, reference = both
    texts = [f"a{c}b {c}{c}1{c}!{c} {c}" for c in map(chr, range(0x400))]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        e.ids for e in reference.encode_batch(texts)
    ]


def test_decoding_invalid_ids_matches_reference(both, dice):
    codec, reference = both
    id_lists = [
        [dice.choice([dice.randrange(300), 99_999]) for _ in range(9)]
        for _ in range(200)
    ]
    decoded = codec.decode(
        pa.array([*id_lists, None, [None, -1]], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [*reference.decode_batch(id_lists, False), "", ""]


def test_very_long_words_match_reference(both, dice):
    codec, reference = both
    texts = ["a" * 50_001, "".join(dice.choices("abeht", k=50_000))]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        e.ids for e in reference.encode_batch(texts)
    ]


def test_backtracking_matches_sequential_merges(dice):
    for _ in range(200):
        vocab, merges = ["a", "b"], []
        while len(merges) < 12:
            left, right = dice.choices(range(len(vocab)), k=2)
            if (text := vocab[left] + vocab[right]) not in vocab and len(text) < 6:
                merges.append((left, right, len(vocab)))
                vocab.append(text)
        encoder = BacktrackingEncoder(**build_merge_tables({0: "a", 1: "b"}, merges))
        tokens = dice.choices([0, 1], k=60)
        word = "".join(vocab[token] for token in tokens)
        for left, right, merged in merges:
            for index in range(len(tokens)):
                if tokens[index : index + 2] == [left, right]:
                    tokens[index : index + 2] = [merged]
        assert encoder.encode(word) == tokens


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(
        Path(get_tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError):
        load_vocabulary(str(tmp_path / "other.json"))


def test_edge_case_rows_round_trip(spark):
    texts = [
        None,
        "",
        " \n",
        "twice",
        "twice",
        "Žetva 🌾<|endoftext|>",
        "long text " * 300_000,
    ]
    docs_df = plain.table(
        spark, "text string, ids string", [(text, "x") for text in texts]
    )
    encoding = BytePairEncoding(spark, get_tokenizer_path("byte_bpe_50k.json"))
    for result_df in (
        encoding.decode(encoding.encode(docs_df)),
        encoding.round_trip(docs_df),
    ):
        actual = collect_sorted(result_df, "text", "decoded")
        assert len(actual) == len(texts) and all(
            (text or "") == decoded for text, decoded in actual
        )
    assert encoding.round_trip(docs_df.limit(0)).collect() == []


def test_sample_corpus_matches_reference(spark, corpus_dir):
    reference = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    expected = []
    for doc_id, text in plain.sample(corpus_dir, "documents", "doc_id", "text"):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert collect_sorted(token_round_trip(spark, corpus_dir)) == sorted(expected)
