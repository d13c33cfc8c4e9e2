"""A keyed permutation of an integer range of any size, using a balanced Feistel network with cycle walking."""

import hashlib

ROUNDS = 10


def _round_function(
    key: bytes, tweak: str, size: int, round_index: int, half_block: int, half_bits: int
) -> int:
    message = f"{tweak}|{size:x}|{round_index}|{half_block:x}".encode()
    digest = hashlib.shake_256(len(key).to_bytes(4, "big") + key + message).digest(
        (half_bits + 7) // 8
    )
    return int.from_bytes(digest, "big") & ((1 << half_bits) - 1)


def permute(
    value: int, size: int, key: bytes, tweak: str, inverse: bool = False
) -> int:
    """Map ``value`` through the permutation of ``range(size)`` determined by ``key`` and ``tweak``.

    The network permutes integers of an even bit width and is reapplied until the result is below ``size``.
    """
    if not 0 <= value < size:
        raise ValueError("The value lies outside the permuted range")
    half_bits = max(((size - 1).bit_length() + 1) // 2, 1)
    while True:
        left, right = divmod(value, 1 << half_bits)
        for round_index in reversed(range(ROUNDS)) if inverse else range(ROUNDS):
            left, right = right, left ^ _round_function(
                key, tweak, size, round_index, right, half_bits
            )
        value = right << half_bits | left
        if value < size:
            return value


def successor(value: int, size: int, key: bytes, tweak: str, step: int = 1) -> int:
    """Return the value ``step`` positions after ``value`` in the keyed cyclic order of the range.

    Unlike a random permutation, this has no fixed points unless ``size`` divides ``step`` (e.g. ``size`` is 1).
    """
    return permute(
        (permute(value, size, key, tweak) + step) % size, size, key, tweak, inverse=True
    )
