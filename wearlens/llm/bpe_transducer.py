"""BPE merges as a lazily determinised finite-state transducer from bytes to token ids.

A token sequence is a valid BPE output if and only if re-encoding each adjacent pair on its own yields the same
pair (Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024). A nondeterministic
automaton can therefore read a token, guess its end, and validate it against the previous token. Each deterministic
state represents all remaining candidate tokenizations. A token is emitted once all candidates agree on it, so the
required lookahead depends on the vocabulary and not on the input length.
"""

import struct
from itertools import pairwise

END = 256
_NUM_SYMBOLS = 257
_NO_MERGE = 1 << 62
_BYTES = [bytes([value]) for value in range(256)]


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Apply reference BPE: repeatedly merge the adjacent pair with the lowest merged rank, leftmost first on ties."""
    parts = [_BYTES[value] for value in piece]
    pair_ranks = [ranks.get(left + right, _NO_MERGE) for left, right in pairwise(parts)]
    while pair_ranks and (min_rank := min(pair_ranks)) != _NO_MERGE:
        index = pair_ranks.index(min_rank)
        parts[index] += parts.pop(index + 1)
        del pair_ranks[index]
        if index:
            pair_ranks[index - 1] = ranks.get(
                parts[index - 1] + parts[index], _NO_MERGE
            )
        if index < len(pair_ranks):
            pair_ranks[index] = ranks.get(parts[index] + parts[index + 1], _NO_MERGE)
    return parts


class Transducer:
    """Maps the bytes of a pre-token to its ids, packed as little-endian 32-bit integers.

    A state holds the pending (not yet emitted) bytes, followed by one byte per prefix giving the length of that
    prefix's last token. Arcs are built on first use and cached. The cache is cleared when it reaches ``max_arcs``,
    which costs time but does not affect the output.
    """

    def __init__(self, ranks: dict[bytes, int], max_arcs: int = 650_000):
        if any(byte not in ranks for byte in _BYTES) or max(map(len, ranks)) > 255:
            raise ValueError(
                "A vocabulary needs all 256 single bytes, and no token of over 255 bytes"
            )
        self._ranks, self._max_arcs = ranks, max_arcs
        packed_ids = {token: struct.pack("<I", rank) for token, rank in ranks.items()}
        self._ids = {
            token: token_id
            for token, token_id in packed_ids.items()
            if merge(token, ranks) == [token]
        }
        # These tokens are unreachable through merges, so they only match whole pre-tokens.
        self._whole_only = {
            token: token_id
            for token, token_id in packed_ids.items()
            if token not in self._ids
        }
        self._stems = {
            token[:length] for token in self._ids for length in range(len(token))
        }
        self._forget()

    def _forget(self) -> None:
        self._states, self._first_arc = [b""], {b"": 0}
        self._arcs: dict[int, tuple[int, bytes]] = {}
        self._verdicts: dict[bytes, bool] = {}

    @property
    def lookahead(self) -> int:
        """The maximum number of pending bytes in any state built so far."""
        return max(map(len, self._states)) // 2

    def encode(self, pre_token: bytes) -> bytes:
        if pre_token in self._whole_only:
            return self._whole_only[pre_token]
        state, arcs, output = 0, self._arcs, []
        for symbol in (*pre_token, END):
            arc = arcs.get(state + symbol)
            if arc is None:
                arc = self._add_arc(self._states[state // _NUM_SYMBOLS], symbol)
                arcs = self._arcs
            state, emitted = arc
            output.append(emitted)
        return b"".join(output)

    def _number(self, state: bytes) -> int:
        """Return the state's offset in the arc table, registering it if new. Arcs are keyed by offset + symbol."""
        offset = self._first_arc.get(state)
        if offset is None:
            offset = self._first_arc[state] = len(self._states) * _NUM_SYMBOLS
            self._states.append(state)
        return offset

    def _add_arc(self, state: bytes, symbol: int) -> tuple[int, bytes]:
        if len(self._arcs) >= self._max_arcs:
            self._forget()
        num_pending = len(state) // 2
        pending = state[:num_pending]
        lengths = state[num_pending:]
        emit_boundary = num_pending
        if symbol != END:
            pending += _BYTES[symbol]
            lengths += _BYTES[self._last_token_length(pending, lengths)]
            emit_boundary = self._agreed_border(pending, lengths)
        emitted, end = b"", emit_boundary
        while end:
            start = end - lengths[end - 1]
            emitted = self._ids[pending[start:end]] + emitted
            end = start
        arc = self._number(pending[emit_boundary:] + lengths[emit_boundary:]), emitted
        self._arcs[self._number(state) + symbol] = arc
        return arc

    def _last_token_length(self, pending: bytes, lengths: bytes) -> int:
        """Return the length of the unique suffix token that can follow the preceding tokens, defaulting to 1."""
        if pending in self._ids:
            return len(pending)
        for start in range(1, len(pending) - 1):
            token = pending[start:]
            if token in self._ids and self._stay_apart(
                pending[start - lengths[start - 1] : start], token
            ):
                return len(token)
        return 1

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        pair_key = self._ids[left] + self._ids[right]
        is_valid_pair = self._verdicts.get(pair_key)
        if is_valid_pair is None:
            is_valid_pair = self._verdicts[pair_key] = merge(
                left + right, self._ranks
            ) == [left, right]
        return is_valid_pair

    def _agreed_border(self, pending: bytes, lengths: bytes) -> int:
        """Backtrack from every possible start of the incomplete token to the last token boundary they all share."""
        prefixes = self._stems
        boundaries = {
            start for start in range(len(pending) + 1) if pending[start:] in prefixes
        }
        while len(boundaries) > 1 and 0 not in boundaries:
            last = max(boundaries)
            boundaries.remove(last)
            boundaries.add(last - lengths[last - 1])
        return min(boundaries)
