"""Stream VByte codec: encodes 32-bit integers in one to four bytes each (Lemire, Kurz and Rupp, 2017).

Lengths are stored separately from the data, four per control byte. One table lookup per control byte gives the
output positions of the next data bytes, so decoding needs no per-integer branching.
"""

import numpy as np

# Maps each control byte to a mask of the stored bytes among the sixteen little-endian bytes of its four integers.
STORED_BYTE_MASKS = np.array(
    [
        [pos % 4 <= control >> (pos // 4 * 2) & 3 for pos in range(16)]
        for control in range(256)
    ]
)


def encode(values: np.ndarray) -> bytes:
    """Encode ``values`` as control bytes followed by data bytes, zero-padding the last group of four."""
    padded = np.zeros(-(-len(values) // 4) * 4, "<u4")
    padded[: len(values)] = values
    length_codes = (
        (padded >= 2**8).view(np.uint8) + (padded >= 2**16) + (padded >= 2**24)
    )
    controls = (
        length_codes[0::4]
        | length_codes[1::4] << 2
        | length_codes[2::4] << 4
        | length_codes[3::4] << 6
    )
    return (
        controls.tobytes()
        + padded.view(np.uint8)[_stored_byte_positions(controls)].tobytes()
    )


def decode(encoded: bytes | memoryview, count: int) -> np.ndarray:
    """Decode the output of :func:`encode`. ``count`` is the number of integers originally encoded."""
    controls, data = np.split(np.frombuffer(encoded, np.uint8), [-(-count // 4)])
    padded = np.zeros(16 * len(controls), np.uint8)
    padded[_stored_byte_positions(controls)] = data
    return padded.view("<u4")[:count]


def _stored_byte_positions(controls: np.ndarray) -> np.ndarray:
    return np.flatnonzero(STORED_BYTE_MASKS.take(controls, axis=0))
