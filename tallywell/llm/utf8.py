"""Incremental UTF-8 decoding, for streams in which a token may end mid-character."""

_INITIAL_STATE = ()
_CONTINUATION_BYTES = range(0x80, 0xC0)

# Well-formed sequences per the Unicode standard: lead bytes and each continuation byte's range.
_VALID_SEQUENCES = (
    (range(0xC2, 0xE0), (_CONTINUATION_BYTES,)),
    (range(0xE0, 0xE1), (range(0xA0, 0xC0), _CONTINUATION_BYTES)),
    (range(0xE1, 0xED), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xED, 0xEE), (range(0x80, 0xA0), _CONTINUATION_BYTES)),
    (range(0xEE, 0xF0), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xF0, 0xF1), (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (
        range(0xF1, 0xF4),
        (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    ),
    (range(0xF4, 0xF5), (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
)
_STATE_AFTER_LEAD = {
    lead: expected for leads, expected in _VALID_SEQUENCES for lead in leads
}
_MAX_INCOMPLETE_BYTES = 3


def _count_incomplete_bytes(data: bytes) -> int:
    """Count the trailing bytes that form a valid but incomplete UTF-8 sequence.

    The state is the tuple of byte ranges still expected. Any unexpected byte resets the state
    machine, so scanning the last three bytes gives the same state as scanning the whole input.
    """
    expected, num_pending = _INITIAL_STATE, 0
    for byte in data[-_MAX_INCOMPLETE_BYTES:]:
        if expected and byte in expected[0]:
            expected = expected[1:]
            num_pending = num_pending + 1
        else:
            expected = _STATE_AFTER_LEAD.get(byte, _INITIAL_STATE)
            num_pending = 1
    return num_pending if expected else 0


class Utf8Stream:
    """Emits each character as soon as it is complete, replacing malformed bytes with U+FFFD."""

    def __init__(self) -> None:
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Return the characters completed by ``data``, buffering any incomplete sequence."""
        data = self._held + data
        num_complete = len(data) - _count_incomplete_bytes(data)
        self._held = data[num_complete:]
        return data[:num_complete].decode(errors="replace")

    def close(self) -> str:
        """Flush the buffer, returning U+FFFD if the input ended mid-character, otherwise ``""``."""
        remaining, self._held = self._held, b""
        return remaining.decode(errors="replace")
