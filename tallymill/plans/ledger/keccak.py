"""Keccak-256, used to hash an event signature into the first topic of its logs.

This is SHA3-256 (FIPS 202) with the original Keccak padding, which ``hashlib`` does not provide. It runs once
per event layout during job setup, never per row.
"""

from collections.abc import Iterator

_RATE_BYTES = 136
_LANE_MASK = 2**64 - 1


def keccak256(message: bytes, padding: int = 0x01) -> bytes:
    """Return the 32-byte digest of ``message``. A ``padding`` of 0x06 gives standard SHA3-256."""
    padded = bytearray([*message, padding, *bytes(-(len(message) + 1) % _RATE_BYTES)])
    padded[-1] |= 0x80
    lanes = [0] * 25
    for start in range(0, len(padded), _RATE_BYTES):
        block = int.from_bytes(padded[start : start + _RATE_BYTES], "little")
        lanes = _permute(
            [
                lane ^ (block >> 64 * index) & _LANE_MASK
                for index, lane in enumerate(lanes)
            ]
        )
    return b"".join(lane.to_bytes(8, "little") for lane in lanes[:4])


def _permute(lanes: list[int]) -> list[int]:
    """Apply Keccak-f[1600]: 24 rounds of theta, rho, pi, chi and iota. Lane (x, y) is at index x + 5y."""
    round_constant_bits = _generate_round_constant_bits()
    for _ in range(24):
        parity = [
            lanes[x] ^ lanes[x + 5] ^ lanes[x + 10] ^ lanes[x + 15] ^ lanes[x + 20]
            for x in range(5)
        ]
        lanes = [
            lane ^ parity[(i - 1) % 5] ^ _rotate_left(parity[(i + 1) % 5], 1)
            for i, lane in enumerate(lanes)
        ]

        permuted, x, y = list(lanes), 1, 0
        for step in range(1, 25):
            rotated = _rotate_left(lanes[x + 5 * y], step * (step + 1) // 2 % 64)
            x, y = y, (2 * x + 3 * y) % 5
            permuted[x + 5 * y] = rotated

        rows = (permuted[start : start + 5] for start in range(0, 25, 5))
        lanes = [
            row[x] ^ ~row[(x + 1) % 5] & row[(x + 2) % 5]
            for row in rows
            for x in range(5)
        ]
        lanes[0] ^= sum(next(round_constant_bits) << 2**power - 1 for power in range(7))
    return lanes


def _rotate_left(lane: int, bits: int) -> int:
    return (lane << bits | lane >> 64 - bits) & _LANE_MASK


def _generate_round_constant_bits() -> Iterator[int]:
    """Yield the output bits of the FIPS 202 LFSR with polynomial x**8 + x**6 + x**5 + x**4 + 1."""
    register = 1
    while True:
        yield register & 1
        register = register << 1 ^ (0x171 if register & 0x80 else 0)
