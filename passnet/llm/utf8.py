"""Incremental UTF-8 decoding for chunked input, such as tokens, which may end in the middle of a character."""

_CONTINUATION_RANGE = range(0x80, 0xC0)

# The bytes that must follow each lead byte in well-formed UTF-8 (The Unicode Standard, table 3-7).
_CONTINUATIONS_BY_LEAD_BYTE = {
    **dict.fromkeys(range(0xC2, 0xE0), (_CONTINUATION_RANGE,)),
    0xE0: (range(0xA0, 0xC0), _CONTINUATION_RANGE),
    **dict.fromkeys(range(0xE1, 0xED), (_CONTINUATION_RANGE, _CONTINUATION_RANGE)),
    0xED: (range(0x80, 0xA0), _CONTINUATION_RANGE),
    **dict.fromkeys(range(0xEE, 0xF0), (_CONTINUATION_RANGE, _CONTINUATION_RANGE)),
    0xF0: (range(0x90, 0xC0), _CONTINUATION_RANGE, _CONTINUATION_RANGE),
    **dict.fromkeys(
        range(0xF1, 0xF4),
        (_CONTINUATION_RANGE, _CONTINUATION_RANGE, _CONTINUATION_RANGE),
    ),
    0xF4: (range(0x80, 0x90), _CONTINUATION_RANGE, _CONTINUATION_RANGE),
}

_MAX_PENDING_BYTES = 3


class Utf8StateMachine:
    """An incremental decoder that tracks an incomplete character's buffered bytes and expected continuation bytes.

    Regardless of chunk boundaries, the output matches decoding all input at once, with U+FFFD per malformed sequence.
    """

    def __init__(self):
        self._held, self._expected = b"", ()

    def feed(self, data: bytes) -> str:
        """Decode ``data`` and return the completed characters, buffering any incomplete trailing sequence."""
        buffer = self._held + data
        # UTF-8 is self-synchronising, so only the last few bytes of a long chunk affect the state.
        if len(data) > _MAX_PENDING_BYTES:
            self._held, self._expected = b"", ()
        for byte in data[-_MAX_PENDING_BYTES:]:
            self._advance(byte)
        return buffer[: len(buffer) - len(self._held)].decode(errors="replace")

    def close(self) -> str:
        """Flush the decoder and reset it for reuse. Return U+FFFD if the last character is incomplete."""
        pending, self._held, self._expected = self._held, b"", ()
        return "�" if pending else ""

    def _advance(self, byte: int) -> None:
        if self._expected and byte in self._expected[0]:
            self._expected = self._expected[1:]
        else:
            self._held, self._expected = b"", _CONTINUATIONS_BY_LEAD_BYTE.get(byte, ())
        self._held = self._held + bytes([byte]) if self._expected else b""
