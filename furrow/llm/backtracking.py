"""Byte-pair encoding of one word in linear time, without replaying the merges.

A token sequence is the encoding of its text if and only if every adjacent pair is compatible,
meaning that encoding the pair's combined text yields the same two tokens. The encoder therefore
takes the longest matching token, falls back to shorter ones until one is compatible with the
previous token, and backtracks from positions with no valid continuation. It never revisits such a
position (van Antwerpen and Neubeck, 2024).
"""

from collections.abc import Sequence
from functools import lru_cache

import ahocorasick

NONE = -1

# Maximum number of entries in the pair-compatibility LRU cache.
TABLE_PAIRS = 1 << 17


def build_merge_tables(
    symbols: dict[int, str], merges: Sequence[tuple[int, int, int]]
) -> dict:
    """Build the lookup tables that `BacktrackingEncoder` takes as keyword arguments.

    Args:
        symbols: The single character that represents each base token.
        merges: The left, right and merged token of each merge, in rank order.
    """
    vocab_size = max([*symbols, *(merged for _, _, merged in merges)]) + 1
    tables = {
        "automaton": ahocorasick.Automaton(),
        "pair_ranks": {},
        "halves": [None] * vocab_size,
        "ranks": [NONE] * vocab_size,
        "lengths": [0] * vocab_size,
        "shorter": [NONE] * vocab_size,
    }
    encoder = BacktrackingEncoder(**tables)
    token_to_text = dict(symbols)
    for rank, (left, right, merged) in enumerate(merges):
        # Skip unreachable merges, which an earlier merge always preempts.
        if (
            left in token_to_text
            and right in token_to_text
            and encoder.stay_apart(left, right)
        ):
            token_to_text[merged] = token_to_text[left] + token_to_text[right]
            encoder.halves[merged] = (left, right)
            encoder.ranks[merged] = encoder.pair_ranks[left, right] = rank

    text_to_token = {text: token for token, text in token_to_text.items()}
    for text, token in text_to_token.items():
        prefixes = (text[:end] for end in range(len(text) - 1, 0, -1))
        encoder.shorter[token] = next(
            (text_to_token[prefix] for prefix in prefixes if prefix in text_to_token),
            NONE,
        )
        encoder.lengths[token] = len(text)
        encoder.automaton.add_word(text, (len(text) - 1, token))
    encoder.automaton.make_automaton()
    return tables


class BacktrackingEncoder:
    """Encodes words as BPE tokens using longest-match search with backtracking.

    Attributes:
        automaton: Finds all tokens in a word in one pass (Aho and Corasick, 1975).
        pair_ranks: The merge rank of each token pair.
        halves, ranks: Per token, the pair it was merged from and the rank of that merge.
        lengths, shorter: Per token, its length in symbols and its longest proper prefix token.
    """

    def __init__(
        self,
        automaton: ahocorasick.Automaton,
        pair_ranks: dict[tuple[int, int], int],
        halves: list[tuple[int, int] | None],
        ranks: list[int],
        lengths: list[int],
        shorter: list[int],
    ):
        self.automaton = automaton
        self.pair_ranks = pair_ranks
        self.halves = halves
        self.ranks = ranks
        self.lengths = lengths
        self.shorter = shorter
        self.compatible = lru_cache(TABLE_PAIRS)(self.stay_apart)

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether two tokens are compatible, i.e. no merge crosses their boundary.

        Their merges are undone in reverse rank order. The tokens are incompatible if, at any step,
        the pair at the boundary has a merge that would have applied before the one just undone.
        """
        ranks, rank_limit = self.ranks, float("inf")
        while self.pair_ranks.get((left, right), rank_limit) >= rank_limit:
            if ranks[left] > ranks[right]:
                rank_limit = ranks[left]
                left = self.halves[left][1]
            elif ranks[right] != NONE:
                # Equal-rank merges apply left to right, so here a tie also crosses the boundary.
                rank_limit = ranks[right] + 1
                right = self.halves[right][0]
            else:
                return True
        return False

    def encode(self, word: str) -> list[int]:
        """Return the token ids of a word. Every character must be a base symbol."""
        lengths = self.lengths
        shorter = self.shorter
        compatible = self.compatible
        longest_match = [NONE] * (len(word) + 1)
        for end, (end_offset, token) in self.automaton.iter(word):
            longest_match[end - end_offset] = token

        tokens = []
        dead_ends = set()
        pos = 0
        token = longest_match[0]
        while pos < len(word):
            if token == NONE:
                dead_ends.add(pos)
                token = tokens.pop()
                pos -= lengths[token]
            elif (end := pos + lengths[token]) not in dead_ends and (
                not tokens or compatible(tokens[-1], token)
            ):
                tokens.append(token)
                pos, token = end, longest_match[end]
                continue
            token = shorter[token]
        return tokens
