"""A byte-level BPE vocabulary from a ``tokenizer.json`` file, applied to batches of texts.

Text in Latin script is normalised and split into words here. For other characters the outcome
depends on the version of the Unicode tables, so those two steps are left to the ``tokenizers``
library. It is given no vocabulary: all merging is done by the backtracking encoder.
"""

import json
import re
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from furrow.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    sizes_to_offsets,
)
from furrow.llm.backtracking import BacktrackingEncoder, build_merge_tables
from furrow.llm.words import is_space

# How many chunks, and how many words, a task remembers the tokens of.
CACHE_ENTRIES = 1 << 17

# Added to the code point of a word's last symbol where the vocabulary marks word ends.
_WORD_END = 0x100

# The words of a byte-level vocabulary whose file names no pattern of its own.
_DEFAULT_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# The first bytes of all characters from U+0300, the first combining mark, on.
_NON_LATIN_PATTERN = rb"[\xcc-\xff]"


def byte_alphabet() -> dict[str, int]:
    """The byte behind each symbol: visible Latin-1 stands for itself, the rest follow U+00FF."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(256 + n): b for n, b in enumerate(others)
    }


def load_vocabulary(path: str) -> dict:
    """The arguments of a `Codec`. A file that it could not follow exactly raises `ValueError`."""
    file = json.loads(Path(path).read_text(encoding="utf-8"))
    lowers, word_pattern = _parse_preprocessing_config(file)
    ids = file["model"]["vocab"]
    suffix = file["model"].get("end_of_word_suffix")
    alphabet = byte_alphabet()

    symbols = {ids[symbol]: chr(byte) for symbol, byte in alphabet.items()}
    if suffix:
        symbols |= {
            ids[symbol + suffix]: chr(alphabet[symbol] + _WORD_END)
            for symbol in alphabet
        }
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in file["model"]["merges"]
    )
    merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]

    added = {token["content"]: token["id"] for token in file["added_tokens"]}
    spellings = [None] * (max((ids | added).values()) + 1)
    for text, token in (ids | added).items():
        is_bytes = file["decoder"] and alphabet.keys() >= set(text)
        spellings[token] = bytes(map(alphabet.get, text)) if is_bytes else text.encode()

    no_model = {"model": {"type": "BPE", "vocab": {}, "merges": []}, "added_tokens": []}
    return {
        "tables": build_merge_tables(symbols, merges),
        "lowers": lowers,
        "word_pattern": word_pattern,
        "preparation": json.dumps(file | no_model),
        "marks_word_ends": bool(suffix),
        "added": added,
        "spellings": pa.array(spellings, pa.binary()),
        "separator": b"" if file["decoder"] else b" ",
    }


def _parse_preprocessing_config(file: dict) -> tuple[bool, str]:
    """Whether a supported file lower-cases its text, and the pattern of its words."""
    model = file["model"]
    splitter = file["pre_tokenizer"] or {}
    normalizer = file["normalizer"]
    *splits, last = splitter.get("pretokenizers", [splitter])
    steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
    known_steps = [{"type": "NFC"}, {"type": "Lowercase"}]
    if splits:
        known_steps.append(
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
        )
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    is_supported = (
        model["type"] == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and all(step in known_steps for step in steps)
        and last.get("type") == (file["decoder"] or last).get("type") == "ByteLevel"
        and not last["add_prefix_space"]
        and len(splits) + last["use_regex"] == 1
        and all(
            split.get("behavior") == "Removed" and split["invert"] for split in splits
        )
        and not any(token[flag] for token in file["added_tokens"] for flag in flags)
        and not any(
            re.search(r"[\s.,]", token["content"]) for token in file["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "Only plain byte-level BPE whose words end at white space is supported."
        )
    word_pattern = splits[0]["pattern"]["Regex"] if splits else _DEFAULT_WORD_PATTERN
    return {"type": "Lowercase"} in steps, word_pattern


class Codec:
    """Encodes and decodes batches inside a task.

    Attributes:
        spellings: The offset table: all tokens' bytes in one buffer, and where each id's begin.
    """

    def __init__(
        self,
        tables: dict,
        lowers: bool,
        word_pattern: str,
        preparation: str,
        marks_word_ends: bool,
        added: dict[str, int],
        spellings: pa.BinaryArray,
        separator: bytes,
    ):
        self.backtracker = BacktrackingEncoder(**tables)
        self.added = added
        self.spellings = spellings
        self.separator = separator
        self.word_end = _WORD_END if marks_word_ends else 0
        self.lowers = lowers
        self.find_words = regex.compile(word_pattern).findall
        self.library = Tokenizer.from_str(preparation)
        any_added = (
            "|".join(map(re.escape, sorted(added, key=len, reverse=True))) or "(?!)"
        )
        self.split_added = re.compile(f"({any_added})").split
        self.is_unusual = re.compile(
            _NON_LATIN_PATTERN + b"|" + any_added.encode()
        ).search
        self.chunk_tokens = lru_cache(CACHE_ENTRIES)(self._chunk_tokens)
        self.word_tokens = lru_cache(CACHE_ENTRIES)(self._word_tokens)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Each text's token ids. Every distinct chunk of the batch is encoded once."""
        data, offsets = flatten_bytes(texts)
        cuts = _chunk_offsets(data, offsets)
        chunks = to_binary_array(data, np.diff(cuts)).dictionary_encode()
        encoded = list(
            map(self.chunk_tokens, chunks.dictionary.to_numpy(zero_copy_only=False))
        )
        tokens, bounds = flatten_bytes(
            pa.array(encoded, pa.large_binary()).take(chunks.indices)
        )
        return to_list_array(
            tokens.view(np.int32), np.diff(bounds[np.searchsorted(cuts, offsets)]) // 4
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Each list's text. Unknown ids are skipped, and broken UTF-8 becomes U+FFFD."""
        flat = ids.flatten().fill_null(-1).to_numpy()
        is_outside = (flat < 0) | (flat >= len(self.spellings))
        pieces = self.spellings.take(pa.array(flat, mask=is_outside))
        known = sizes_to_offsets(pieces.is_valid().to_numpy(zero_copy_only=False))
        sizes = np.diff(
            known[sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
        )
        texts = pc.binary_join(to_list_array(pieces.drop_null(), sizes), self.separator)
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _chunk_tokens(self, chunk: bytes) -> bytes:
        """Tokens are cached as raw 32-bit integers, which take a fraction of a list's memory."""
        text = chunk.decode()
        if not self.is_unusual(chunk):
            words = self.find_words(text.lower() if self.lowers else text)
            return b"".join(map(self.word_tokens, words))
        tokens = []
        for place, part in enumerate(self.split_added(text)):
            if place % 2:
                tokens.append(array("i", [self.added[part]]).tobytes())
            else:
                tokens += map(self.word_tokens, self._unusual_words(part))
        return b"".join(tokens)

    def _unusual_words(self, text: str) -> list[str]:
        if normalizer := self.library.normalizer:
            text = normalizer.normalize_str(text)
        return [
            text[slice(*span)]
            for _, span in self.library.pre_tokenizer.pre_tokenize_str(text)
        ]

    def _word_tokens(self, word: str) -> bytes:
        data = word.encode()
        symbols = data[:-1].decode("latin-1") + chr(data[-1] + self.word_end)
        return array("i", self.backtracker.encode(symbols)).tobytes()


def _chunk_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Cut texts where no word and no normalisation reaches across.

    That is between a small letter and a full stop or comma, and where a run of white space begins.
    A run may have begun with white space beyond ASCII: all such characters start with the byte C2
    if they have two bytes, and with E1 to E3 if they have three.
    """
    may_be_space = is_space(data)
    is_cut = np.append(may_be_space, True)
    may_be_space[1:] |= data[:-1] == 0xC2
    may_be_space[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
    is_cut[1:] &= ~may_be_space
    is_stop = (data == ord(".")) | (data == ord(","))
    is_cut[1:-1] |= is_stop[1:] & (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    is_cut[offsets] = True
    return np.flatnonzero(is_cut)
