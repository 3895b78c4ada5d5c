"""Deterministic pseudorandom values.

Values come from hashing the row key rather than from a stateful generator, so they
do not depend on row order, partitioning or task retries.
"""

from __future__ import annotations

from hearthwatt.functions.sql import literal


def random_bits(salt: str, seed: str | int, *keys: str) -> str:
    """Hash the keys to 64 pseudorandom bits. `salt` keeps different uses of the same keys independent."""
    return f"xxhash64({literal(salt)}, bigint({seed}), {', '.join(keys)})"


def uniform(bits: str) -> str:
    """Convert `random_bits` output to a uniform sample in [0, 1)."""
    return f"(shiftrightunsigned({bits}, 11) / pow(2, 53))"


def standard_normal(bits: str) -> str:
    """Convert the two 32-bit halves of `random_bits` to a standard normal sample using the Box-Muller transform."""
    uniform_sample = f"(shiftrightunsigned({bits}, 32) + 0.5D) / pow(2, 32)"
    angle = f"({bits} & {2**32 - 1}) * (2 * pi() / pow(2, 32))"
    return f"(sqrt(-2 * ln({uniform_sample})) * cos({angle}))"
