"""SimHash fingerprints of sliding word windows, and lookup keys for exact Hamming radius search.

A fingerprint bit is set if it is set in a majority of the window's word hashes. The 64 counts are
bit-sliced, with one column per binary digit, and summed by an adder network. This reduces the
computation to a few bitwise operations per word in Spark's generated code.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame


def window_fingerprints(df: DataFrame, widths: Sequence[int], stride: int) -> DataFrame:
    """Explode the ``words`` array into one row per zero-based window ``start``, in steps of ``stride``.

    The ``fingerprints`` array holds one SimHash per window width. ``widths`` must be in ascending order.
    Positions past the last word are zero-padded and add nothing to the bit counts.
    """
    passthrough_cols = [name for name in df.columns if name != "words"]
    hashes_expr = f"concat(transform(words, word -> xxhash64(word)), array_repeat(0L, {widths[-1]})) AS hashes"
    start_expr = f"explode(sequence(0, greatest(size(hashes) - {widths[-1] + widths[0]}, 0), {stride})) AS start"
    windows = df.selectExpr(*passthrough_cols, hashes_expr).selectExpr("*", start_expr)
    windows = windows.selectExpr(
        *passthrough_cols, "start", f"slice(hashes, start + 1, {widths[-1]}) AS hashes"
    )

    base_cols = [*passthrough_cols, "start", "hashes"]
    majority_cols = []
    digit_cols = []
    for prev_width, width in zip([0, *widths], widths):
        counter = _BitCounter(digit_cols, f"bits_{width}")
        counter.add(
            [
                f"element_at(hashes, {position + 1})"
                for position in range(prev_width, width)
            ]
        )
        for layer in counter.layers.values():
            windows = windows.selectExpr("*", *layer)
        digit_cols = counter.digits()
        majority_expr = f"{counter.at_least(width // 2 + 1)} AS majority_{width}"
        # A generator over all columns starts a new codegen method. One method with all the adders is too large to JIT.
        windows = windows.selectExpr(
            f"inline(array(struct({', '.join([*base_cols, *majority_cols, *digit_cols, majority_expr])})))"
        )
        majority_cols.append(f"majority_{width}")
    return windows.selectExpr(
        *passthrough_cols, "start", f"array({', '.join(majority_cols)}) AS fingerprints"
    )


class _BitCounter:
    """Builds column expressions that count how many inputs have each of the 64 bits set.

    Counting resumes from ``digit_cols``, the output of an earlier counter. Expressions in a layer
    reference only those columns and columns from earlier layers.
    """

    def __init__(self, digit_cols: Sequence[str], prefix: str):
        self.layers: dict[int, list[str]] = defaultdict(list)
        self._prefix = prefix
        self._depths = dict.fromkeys(digit_cols, 0)
        self._digits = [deque([digit]) for digit in digit_cols] or [deque()]

    def add(self, expressions: Sequence[str]) -> None:
        """Add the set bits of the given SQL expressions to the counts."""
        self._digits[0].extend(self._column(expression) for expression in expressions)
        for position, pending in enumerate(self._digits):
            while len(pending) > 1:
                terms = [pending.popleft() for _ in range(min(len(pending), 3))]
                carry = (
                    "{0} & {1}"
                    if len(terms) == 2
                    else "({0} & {1}) | ({2} & ({0} ^ {1}))"
                )
                if position + 1 == len(self._digits):
                    self._digits.append(deque())
                pending.append(self._column(" ^ ".join(terms), terms))
                self._digits[position + 1].append(
                    self._column(carry.format(*terms), terms)
                )

    def digits(self) -> list[str]:
        """Return the columns holding the binary digits of the counts, least significant first."""
        return [digit for (digit,) in self._digits]

    def at_least(self, min_count: int) -> str:
        """Return a SQL expression for the mask of bits whose current count is at least ``min_count``."""
        mask_expr = "-1L"
        for position, digit in enumerate(self.digits()):
            mask_expr = (
                f"({digit} {'&' if min_count >> position & 1 else '|'} {mask_expr})"
            )
        return mask_expr

    def _column(self, expression: str, input_cols: Sequence[str] = ()) -> str:
        name = f"{self._prefix}_{len(self._depths)}"
        self._depths[name] = max(
            (self._depths[column] + 1 for column in input_cols), default=0
        )
        self.layers[self._depths[name]].append(f"{expression} AS {name}")
        return name


@dataclass(frozen=True)
class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    Two fingerprints within Hamming distance ``radius`` differ by at most ``radius // n_blocks`` bits in some block.
    Fingerprints are indexed under all such variants of each block, so probes have no false negatives.
    """

    radius: int = 7
    n_blocks: int = 4

    def __post_init__(self) -> None:
        if self.n_blocks not in (2, 4, 8) or self.radius < 0:
            raise ValueError(
                "A fingerprint has 2, 4 or 8 blocks, and the radius cannot be negative"
            )

    def probe_keys(self, fingerprint: str, table: str) -> list[str]:
        """Return a SQL key expression per fingerprint block. ``table`` is an integer expression for the table id."""
        block_bits = 64 // self.n_blocks
        return [
            f"shiftleft({table} * {self.n_blocks}L + {block}, {block_bits})"
            f" | (shiftrightunsigned({fingerprint}, {block * block_bits}) & {2**block_bits - 1}L)"
            for block in range(self.n_blocks)
        ]

    def flips(self) -> list[int]:
        """Return the XOR masks that generate every indexed variant of a block's key."""
        positions = range(64 // self.n_blocks)
        max_flips = self.radius // self.n_blocks
        return [
            sum(1 << bit for bit in flipped_bits)
            for n in range(max_flips + 1)
            for flipped_bits in combinations(positions, n)
        ]
