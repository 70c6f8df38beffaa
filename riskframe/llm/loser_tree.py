"""K-way merge of front-coded sorted runs, using a loser tree that caches longest common prefix (LCP) lengths.

See Ng and Kakehi, "Merging string sequences by longest common prefixes" (2008), and Bingmann,
Sanders and Schimek, "Communication-efficient string sorting" (2020).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

_EXHAUSTED = -1


def merge_runs(
    runs: Sequence[Iterable[tuple[int, bytes]]], width: int
) -> Iterator[tuple[int, int, bytes]]:
    """Merge sorted runs of strings that are padded with zero bytes to ``width``.

    Each string in a run is encoded as its LCP length with the previous string and the remaining suffix.
    Yields the run index, the LCP length with the previous output, and the padded string.

    Each node stores its loser and the loser's LCP length with the winner. Along the path of the last
    output, all LCPs are relative to that output, so the longer LCP wins without comparing bytes.
    Strings are compared only when their LCP lengths are equal, starting after the common prefix.
    """
    n_leaves = 1 << max(len(runs) - 1, 0).bit_length()
    iterators = [iter(run) for run in runs] + [iter(())] * (n_leaves - len(runs))
    heads = [b""] * n_leaves
    losers: list[int | None] = [None] * n_leaves
    lcps = [_EXHAUSTED] * n_leaves

    def advance(run: int) -> tuple[int, int]:
        """Propagate a run's next string up the tree. During initialization, stop at the first empty node."""
        lcp, suffix = next(iterators[run], (_EXHAUSTED, b""))
        heads[run] = (heads[run][:lcp] + suffix).ljust(width, b"\0")
        node = run + n_leaves
        while node := node >> 1:
            other_run, other_lcp = losers[node], lcps[node]
            if other_run is None:
                losers[node], lcps[node] = run, lcp
                break
            if other_lcp > lcp:
                losers[node], lcps[node], run, lcp = run, lcp, other_run, other_lcp
            elif other_lcp == lcp and _EXHAUSTED < lcp < width:
                value = int.from_bytes(heads[run][lcp:])
                other_value = int.from_bytes(heads[other_run][lcp:])
                lcps[node] = width - ((value ^ other_value).bit_length() + 7) // 8
                if other_value < value:
                    losers[node], run = run, other_run
        return run, lcp

    for leaf in range(n_leaves):
        winner, lcp = advance(leaf)
    while lcp != _EXHAUSTED:
        yield winner, lcp, heads[winner]
        winner, lcp = advance(winner)
