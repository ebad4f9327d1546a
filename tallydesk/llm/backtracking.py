"""Linear-time byte-pair encoding (BPE) of a single word, without replaying the merges.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning that encoding the pair's text yields the same two tokens. The encoder therefore scans left to right,
picks the longest token compatible with the previous one, and backtracks if there is none. Every prefix
has exactly one valid encoding, so dead-end positions are never retried.
"""

import math
from array import array
from collections.abc import Sequence

import ahocorasick

# A prime, so that pairs hash evenly across the cache slots.
COMPATIBILITY_SLOTS = 2**19 - 1
NO_TOKEN = -1


class BacktrackingEncoder:
    """BPE encoder for words over an alphabet of single characters.

    Token ids are assigned in order: first the ``alphabet``, then one for each entry in ``merges``,
    which combines two earlier tokens.
    """

    def __init__(self, alphabet: Sequence[str], merges: Sequence[tuple[int, int]]):
        self._letters = len(alphabet)
        self._size = len(alphabet) + len(merges)
        self._lefts, self._rights = (
            array("i", [NO_TOKEN] * self._letters) for _ in range(2)
        )
        self._merged: dict[int, int] = {}
        for token, (left, right) in enumerate(merges, self._letters):
            self._lefts.append(left)
            self._rights.append(right)
            self._merged.setdefault(left * self._size + right, token)
        self._compatibility = array("q", [-1]) * COMPATIBILITY_SLOTS

        vocab = list(alphabet)
        for token, (left, right) in enumerate(merges, self._letters):
            # A token whose merge is always pre-empted by another is unreachable, so its text is left empty.
            is_reachable = (
                vocab[left]
                and vocab[right]
                and self._stay_apart(left, right, until=token)
            )
            vocab.append(vocab[left] + vocab[right] if is_reachable else "")
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, token_text in enumerate(vocab):
            self._automaton.add_word(token_text, token)
        self._automaton.make_automaton()
        self._lengths = array("i", map(len, vocab))
        self._next_shorter = array(
            "i", (self._longest_prefix(token_text[:-1]) for token_text in vocab)
        )

    def encode(self, word: str) -> list[int]:
        """Encode a non-empty word as token ids."""
        lengths = self._lengths
        is_compatible = self._compatible
        longest_token_at = {
            last_index + 1 - lengths[token]: token
            for last_index, token in self._automaton.iter(word)
        }
        tokens: list[int] = []
        dead_ends = set()
        position, token = 0, longest_token_at[0]
        while True:
            end = position + lengths[token]
            if end not in dead_ends and (
                not tokens or is_compatible(tokens[-1], token)
            ):
                tokens.append(token)
                if end == len(word):
                    return tokens
                position, token = end, longest_token_at[end]
            elif (shorter_token := self._next_shorter[token]) != NO_TOKEN:
                token = shorter_token
            else:
                dead_ends.add(position)
                token = tokens.pop()
                position -= lengths[token]

    def _compatible(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens are compatible, using a direct-mapped cache.

        There are billions of pairs, so the cache is filled lazily and a collision evicts the previous entry.
        """
        pair_key = left * self._size + right
        slot = pair_key % COMPATIBILITY_SLOTS
        entry = self._compatibility[slot]
        if entry >> 1 != pair_key:
            entry = self._compatibility[slot] = pair_key << 1 | self._stay_apart(
                left, right
            )
        return entry & 1 == 1

    def _stay_apart(self, left: int, right: int, until: float = math.inf) -> bool:
        """Return True if no merge ranked before ``until`` crosses the boundary while the two tokens are built.

        Their merges are undone in reverse order. For merges of equal rank, the leftmost is applied first.
        """
        while self._merged.get(left * self._size + right, math.inf) >= until:
            if left < self._letters and right < self._letters:
                return True
            if left > right:
                until, left = left, self._rights[left]
            else:
                until, right = right + 1, self._lefts[right]
        return False

    def _longest_prefix(self, text: str) -> int:
        prefixes = (text[:length] for length in range(len(text), 0, -1))
        return next(
            (
                self._automaton.get(prefix)
                for prefix in prefixes
                if prefix in self._automaton
            ),
            NO_TOKEN,
        )
