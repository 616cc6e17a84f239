"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE can produce.

The construction follows Berglund, Martens and van der Merwe (2024). It starts from a single state with a
self-loop for each base symbol, then applies a *gadget* for each merge (u, v) in rank order:

* wherever an arc u is followed by an arc v, add an arc uv to the target state of v;
* redirect the arcs u to a copy of their target state without the arc v (and without uv, if u equals v).

All arcs with the same label share a target state, and each state has an arc for nearly every token. The
transition table therefore stores only each token's target and each state's *gaps*: its missing columns.
An arc uv exists wherever u did at the time of the merge, so a gap at v also covers all tokens that later
merges build by extending v. Columns are ordered so that those tokens form a contiguous range.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence

_NO_TOKEN = -1

Merge = tuple[int, int, int]


def _assign_token_ranges(
    symbols: Sequence[int], merges: Sequence[Merge], size: int
) -> tuple[list[int], list[int]]:
    """Return each token's column and range width. A range holds the token, then its extensions, latest first."""
    widths = [1] * size
    columns = [0] * size
    offset = 0
    for left, _, merged in reversed(merges):
        widths[left] += widths[merged]
    for symbol in symbols:
        columns[symbol], offset = offset, offset + widths[symbol]
    unassigned = widths.copy()
    for left, _, merged in merges:
        unassigned[left] -= widths[merged]
        columns[merged] = columns[left] + unassigned[left]
    return columns, widths


def _with_gap(gaps: array, start: int, end: int) -> array:
    """Return a state's sorted gap boundaries with the interval [start, end) merged in."""
    lo = bisect_left(gaps, start)
    hi = bisect_right(gaps, end)
    boundaries = [
        boundary for boundary, index in ((start, lo), (end, hi)) if index % 2 == 0
    ]
    return gaps[:lo] + array("i", boundaries) + gaps[hi:]


class MergeAutomaton:
    """DFA built from a BPE vocabulary and its merges. `word_end` is the optional end-of-word suffix."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        word_end: str = "",
    ):
        rules = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in merges
        ]
        merged_tokens = {merged for *_, merged in rules}
        size = max(vocabulary.values()) + 1
        self._symbols = {
            label: token
            for label, token in vocabulary.items()
            if token not in merged_tokens
        }
        self._word_end, self._size = word_end, size
        self._build_speller(rules)
        self._columns, widths = _assign_token_ranges(
            list(self._symbols.values()), rules, size
        )
        self._apply_gadgets(rules, widths)

    def _apply_gadgets(self, merges: Sequence[Merge], widths: list[int]) -> None:
        """Populate `_gaps_after` with the gaps of each token's target state."""
        self._gaps_after = [array("i")] * self._size
        self._has_arcs = [True] * self._size
        for left, right, merged in merges:
            self._has_arcs[merged] = self._has_arcs[left] and self._has_arc(
                self._gaps_after[left], right
            )
            if self._has_arcs[merged]:
                start = self._columns[right]
                self._gaps_after[merged] = self._gaps_after[right]
                self._gaps_after[left] = _with_gap(
                    self._gaps_after[left], start, start + widths[right]
                )
            # Gaps added at `left` by later merges must not cover `merged`.
            widths[left] -= widths[merged]

    def _build_speller(self, merges: Sequence[Merge]) -> None:
        """Build a trie for longest-prefix matching, linking each token to its next shorter prefix token."""
        token_symbols = {symbol: (symbol,) for symbol in self._symbols.values()}
        for left, right, merged in merges:
            if (
                merged in token_symbols
                or left not in token_symbols
                or right not in token_symbols
            ):
                raise ValueError(
                    "each merge must make a new token out of two earlier ones"
                )
            token_symbols[merged] = token_symbols[left] + token_symbols[right]
        self._steps: dict[int, int] = {}
        self._longest, self._shorter, self._lengths = (
            [_NO_TOKEN],
            [_NO_TOKEN] * self._size,
            [0] * self._size,
        )
        for token, symbols in sorted(
            token_symbols.items(), key=lambda item: len(item[1])
        ):
            node = 0
            for symbol in symbols:
                parent = node
                node = self._steps.setdefault(
                    node * self._size + symbol, len(self._longest)
                )
                if node == len(self._longest):
                    self._longest.append(self._longest[parent])
            self._shorter[token], self._longest[node], self._lengths[token] = (
                self._longest[node],
                token,
                len(symbols),
            )

    def _has_arc(self, gaps: Sequence[int], token: int) -> bool:
        return (
            self._has_arcs[token] and bisect_right(gaps, self._columns[token]) % 2 == 0
        )

    def _longest_token(self, symbols: Sequence[int], start: int) -> int:
        node = 0
        transitions = self._steps
        size = self._size
        for position in range(start, len(symbols)):
            if not (child := transitions.get(node * size + symbols[position])):
                break
            node = child
        return self._longest[node]

    def accepts(self, tokens: Sequence[int]) -> bool:
        """Check whether `tokens` is exactly the BPE encoding of its underlying symbols."""
        states = [(), *(self._gaps_after[token] for token in tokens)]
        return all(map(self._has_arc, states, tokens))

    def encode(self, word: str) -> list[int]:
        """Encode a word as the token ids on its unique accepting path, skipping out-of-vocabulary characters.

        Tries the longest token first and backtracks on dead ends. Each prefix of the word has at most one
        path, so no position is visited twice and the running time is linear in the word length.
        """
        labels = [*word[:-1], word[-1:] + self._word_end]
        symbols = [
            symbol for symbol in map(self._symbols.get, labels) if symbol is not None
        ]
        path, position = [], 0
        while position < len(symbols):
            token = self._longest_token(symbols, position)
            while token == _NO_TOKEN or not self._has_arc(
                self._gaps_after[path[-1]] if path else (), token
            ):
                if token == _NO_TOKEN:
                    token = path.pop()
                    position -= self._lengths[token]
                token = self._shorter[token]
            path.append(token)
            position += self._lengths[token]
        return path
