"""Incremental UTF-8 decoding of byte chunks that may start or end mid-character."""

_BETWEEN, _BROKEN = "between characters", "broken"

# Well-formed UTF-8 (Unicode Standard, table 3-7): maps each state to its valid byte ranges and their next states.
_TRANSITION_RANGES = {
    _BETWEEN: (
        (0x00, 0x7F, _BETWEEN),
        (0xC2, 0xDF, "one to go"),
        (0xE0, 0xE0, "after E0"),
        (0xE1, 0xEC, "two to go"),
        (0xED, 0xED, "after ED"),
        (0xEE, 0xEF, "two to go"),
        (0xF0, 0xF0, "after F0"),
        (0xF1, 0xF3, "three to go"),
        (0xF4, 0xF4, "after F4"),
    ),
    "one to go": ((0x80, 0xBF, _BETWEEN),),
    "two to go": ((0x80, 0xBF, "one to go"),),
    "three to go": ((0x80, 0xBF, "two to go"),),
    "after E0": ((0xA0, 0xBF, "one to go"),),
    "after ED": ((0x80, 0x9F, "one to go"),),
    "after F0": ((0x90, 0xBF, "two to go"),),
    "after F4": ((0x80, 0x8F, "two to go"),),
}
_NEXT_STATE = {
    (state, byte): target
    for state, ranges in _TRANSITION_RANGES.items()
    for low, high, target in ranges
    for byte in range(low, high + 1)
}
_MAX_PENDING_BYTES = 3


class Utf8Stream:
    """Incremental decoder that emits each character once it is complete. Invalid bytes are replaced with U+FFFD."""

    def __init__(self) -> None:
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Decode a chunk, buffering any incomplete trailing character.

        The state machine only needs to scan the last few bytes because it resynchronises on any lead byte.
        """
        data = self._held + data
        state, char_start = _BETWEEN, len(data)
        for offset in range(max(len(data) - _MAX_PENDING_BYTES, 0), len(data)):
            next_state = (
                _BROKEN
                if state == _BETWEEN
                else _NEXT_STATE.get((state, data[offset]), _BROKEN)
            )
            if next_state == _BROKEN:
                state = _NEXT_STATE.get((_BETWEEN, data[offset]), _BETWEEN)
                char_start = offset
            else:
                state = next_state
        decode_end = len(data) if state == _BETWEEN else char_start
        self._held = data[decode_end:]
        return data[:decode_end].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer at the end of the stream, returning U+FFFD if the last character was truncated."""
        pending, self._held = self._held, b""
        return "�" if pending else ""
