"""Byte-pair encoding by dynamic programming over prefixes (based on Berglund and van der Merwe, 2023).

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is. Each prefix of a text therefore
has exactly one valid last token: the one that ends there and can follow the last token of the preceding prefix.
Storing these gives the encoding of every prefix. Appends leave existing entries intact; edits only affect nearby ones.
"""

from collections.abc import Iterator, Mapping
from itertools import count

import ahocorasick

# Sentinel for the last token of the empty prefix and for the parts of a single-byte token.
NO_TOKEN = -1
PAIR_CACHE_SIZE = 1 << 20


class Vocabulary:
    """A byte-level BPE vocabulary whose token IDs are also the merge ranks."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        self._parts = [(NO_TOKEN, NO_TOKEN)] * len(self.tokens)
        self._merges: dict[tuple[int, int], int] = {}
        # Rank of the merge that creates each token. Single-byte tokens precede all merges, regardless of their IDs.
        self._made_at = [NO_TOKEN] * len(self.tokens)
        for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
            self.tokens[rank] = token
            if len(token) > 1:
                self._parts[rank], self._made_at[rank] = (
                    self._last_merge(token, ranks),
                    rank,
                )
        self.longest = max(map(len, ranks))
        self.byte_tokens = [ranks[bytes([byte])] for byte in range(256)]

    def may_follow(self, left: int, right: int, before: int | None = None) -> bool:
        """Check whether BPE encodes the concatenated bytes of `left` and `right` as exactly these two tokens.

        If `before` is set, only merges ranked below it apply. Merges at the token boundary are undone in reverse order.
        The pair is invalid if the adjacent parts would merge before either is consumed. Ties go to the leftmost merge.
        """
        rank_limit = len(self.tokens) if before is None else before
        while self._merges.get((left, right), rank_limit) >= rank_limit:
            if self._made_at[left] > self._made_at[right]:
                rank_limit, left = left, self._parts[left][1]
            elif self._made_at[right] != NO_TOKEN:
                rank_limit = right + 1
                right = self._parts[right][0]
            else:
                return True
        return False

    def _last_merge(self, token: bytes, ranks: Mapping[bytes, int]) -> tuple[int, int]:
        rank = ranks[token]
        for split_index in range(1, len(token)):
            parts = token[:split_index], token[split_index:]
            if all(len(part) == 1 or ranks.get(part, rank) < rank for part in parts):
                pair = ranks[parts[0]], ranks[parts[1]]
                if self.may_follow(*pair, before=rank):
                    self._merges[pair] = rank
                    return pair
        raise ValueError(f"the token {token!r} is not the merge of two earlier ones")


class TokenMatcher:
    """An Aho-Corasick automaton over all multi-byte tokens, with cached pair validity checks. Built once per task."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.automaton = ahocorasick.Automaton()
        miss_counter = count()
        for rank, token in enumerate(vocabulary.tokens):
            if token and len(token) > 1:
                can_follow = _PairValidityCache(vocabulary, rank, miss_counter)
                self.automaton.add_word(
                    token.decode("latin-1"), (rank, len(token), can_follow)
                )
        self.automaton.make_automaton()


class _PairValidityCache(dict):
    """Memoize `may_follow` for one right token. A task caches its first `PAIR_CACHE_SIZE` pairs, the common ones."""

    __slots__ = ("_checks", "_token", "_vocabulary")

    def __init__(self, vocabulary: Vocabulary, token: int, miss_counter: Iterator[int]):
        self._vocabulary = vocabulary
        self._token = token
        self._checks = miss_counter

    def __missing__(self, left: int) -> bool:
        is_valid = left == NO_TOKEN or self._vocabulary.may_follow(left, self._token)
        if next(self._checks) < PAIR_CACHE_SIZE:
            self[left] = is_valid
        return is_valid


class PrefixTable:
    """A byte string and the `last` token of each of its prefixes, indexed by prefix length."""

    def __init__(self, matcher: TokenMatcher, data: bytes = b""):
        self._matcher = matcher
        self.data = b""
        self.last = [NO_TOKEN]
        self.append(data)

    def ids(self, length: int | None = None) -> list[int]:
        """Return the token IDs of the data, or of its first `length` bytes."""
        tokens = self._matcher.vocabulary.tokens
        end = len(self.data) if length is None else length
        ids = []
        while end:
            ids.append(token := self.last[end])
            end -= len(tokens[token])
        return ids[::-1]

    def append(self, chunk: bytes) -> None:
        """Append bytes, rescanning only the existing bytes that a new token could overlap.

        The last token of a prefix defaults to its final byte unless a longer token ending there is valid.
        """
        vocabulary = self._matcher.vocabulary
        start = max(len(self.data) - vocabulary.longest, 0)
        # Indexed by the offset of each prefix's final byte from `start`. The preceding entry goes last, at index -1.
        last_tokens = [
            *self.last[start + 1 :],
            *map(vocabulary.byte_tokens.__getitem__, chunk),
            self.last[start],
        ]
        resolved_end = len(self.data) - start - 1
        self.data += chunk
        if vocabulary.longest > 1:
            for end, (token, length, can_follow) in self._matcher.automaton.iter(
                self.data[start:].decode("latin-1")
            ):
                if end > resolved_end and can_follow[last_tokens[end - length]]:
                    last_tokens[end], resolved_end = token, end
        self.last[start + 1 :] = last_tokens[:-1]

    def replace(self, start: int, end: int, replacement: bytes) -> int:
        """Replace the bytes from `start` to `end` and return the number of recomputed entries.

        An entry depends on at most as many preceding entries as the longest token has bytes. Once that many consecutive
        entries after the edit are unchanged, all later entries are unchanged too.
        """
        max_token_len = self._matcher.vocabulary.longest
        old_data = self.data
        old_last = self.last
        self.data, self.last = old_data[:start], old_last[: start + 1]
        self.append(replacement)
        while end < len(old_data):
            self.append(old_data[end : end + max_token_len])
            end += max_token_len
            if (
                self.last[-max_token_len:]
                == old_last[end - max_token_len + 1 : end + 1]
            ):
                break
        n_computed = len(self.data) - start
        self.data, self.last = (
            self.data + old_data[end:],
            self.last + old_last[end + 1 :],
        )
        return n_computed
