"""Hash numeric IDs into a fixed-size bitmap.

A bitmap is stored as one row per non-zero 64-bit word, so it can be distributed across the cluster,
merges with a plain ``bit_or`` and stays small while it is sparse.
"""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_ID_LENGTH = len(str(-(2**63)))
_MAX_BITS = 2**52
_FALLBACK_BITS = 2**27


@dataclass(frozen=True)
class Bitmap:
    """Bitmap size and hash parameters. Colliding IDs count once, so counts are a lower bound.

    A size of 0 or less falls back to 2^27 bits.
    """

    bits: int = 2**29
    multiplier: int = 71

    def __post_init__(self):
        if self.bits > _MAX_BITS:
            raise ValueError(
                f"a bitmap can have at most {_MAX_BITS} bits, not {self.bits}"
            )

    def bit(self, id_column: str) -> Column:
        """Return the ID's bit index: a polynomial hash of its decimal string, base ``multiplier``.

        Start from the hash of an equally long string of zeros, then add the offset from ``'0'`` of
        each digit and any minus sign. The powers are precomputed modulo the bitmap size, so this
        is plain arithmetic that cannot overflow.
        """
        num_bits = self.bits if self.bits > 0 else _FALLBACK_BITS
        quoted_id = f"`{id_column}`"
        powers = [
            pow(self.multiplier, exponent, num_bits)
            for exponent in range(_MAX_ID_LENGTH)
        ]
        max_exponent = f"length(string({quoted_id})) - 1"
        terms = [
            f"{ord('0')}L * get(array{tuple(accumulate(powers))}, {max_exponent})",
            f"if({quoted_id} < 0, {ord('-') - ord('0')}L, 0) * get(array{tuple(powers)}, {max_exponent})",
            *(
                f"abs({quoted_id} div {10**n} % 10) * {power}L"
                for n, power in enumerate(powers[:-1])
            ),
        ]
        return F.expr(f"({' + '.join(terms)}) % {num_bits}L")


def word_index(bit: Column) -> Column:
    """Return the index of the 64-bit word that contains a bit."""
    return F.shiftright(bit, 6)


def bitmap_word_agg(bit: Column) -> Column:
    """Aggregate a group's bit indices into a 64-bit word with exactly those bits set."""
    return F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))
    )


def bits_set(word: Column | str) -> Column:
    """Count the set bits across all words in a group."""
    return F.sum(F.bit_count(word))
