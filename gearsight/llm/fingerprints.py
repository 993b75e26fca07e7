"""Document fingerprints by one-permutation MinHash with optimal densification.

Each run of five words is hashed once. The hash's top bits name one of ``BINS``
bins, and each bin keeps its smallest hash. An empty bin borrows from another:
every bin has its own pseudo-random order of the others, and takes the first
that isn't empty. So two texts agree in a bin as often as their shingle sets
overlap, however short they are. Only the low byte of each bin is stored; the
chance that unequal values share it is taken out of the estimate.

All of it is built from column functions. A null text is an empty one; a text of
fewer than five words is one shingle; a text without words has the empty
fingerprint, which is like another empty one (1.0) and unlike all else (0.0).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bins of a fingerprint; the standard error of a likeness J is sqrt(J (1 - J) / BINS).
BINS = 128
_BIN_SHIFT = 64 - 7
SHINGLE = 5

#: Odd multipliers of the hash functions that say where an empty bin looks first.
_PROBES = (40503, 30011, 50023, 20011, 60013, 10007)


def shingle_hashes(text: Column, size: int = SHINGLE) -> Column:
    """A 64-bit hash of each run of ``size`` words; of all words if there are fewer."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.transform(
        F.filter(F.array(F.split(trimmed, r"[\x20\x09-\x0D]+")), lambda w: w != F.array(F.lit(""))),
        lambda w: F.transform(
            # Reading single words keeps this linear: slice() copies the whole array each time.
            F.sequence(F.lit(0), F.greatest(F.size(w) - size, F.lit(0))),
            lambda i: F.xxhash64(*(F.get(w, i + j) for j in range(size))),
        ),
    )


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, _BIN_SHIFT).cast("int")


def _smallest_per_bin(hashes: Column) -> Column:
    """The smallest hash of each bin that has any, ascending."""
    return F.transform(
        F.array(F.sort_array(hashes)),
        # Top bits that differ from those of the hash before start a new bin.
        lambda s: F.concat(F.slice(s, 1, 1), F.filter(s, lambda x, i: F.shiftrightunsigned(x.bitwiseXOR(F.get(s, i - 1)), _BIN_SHIFT) != 0)),
    )[0]


def _all_bins(smallest: Column) -> Column:
    """One value for each bin, borrowed where the bin is empty."""

    def fill(values: Column) -> Column:
        # Passed on as a lambda's argument, the map is built once and not for each bin.
        held = F.array(F.map_from_arrays(F.transform(values, _bin), values))
        dense = F.transform(held, lambda m: F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.try_element_at(m, b)))

        def value(dense: Column, b: Column) -> Column:
            probes = [F.get(dense, F.pmod(F.shiftright(b * m + m * m, 4), F.lit(BINS)).cast("int")) for m in _PROBES]
            nearest = F.array_min(F.transform(values, lambda v: F.struct(F.xxhash64(b, _bin(v)).alias("order"), v.alias("value"))))["value"]
            return F.coalesce(F.get(dense, b), *probes, nearest)

        return F.transform(dense, lambda d: F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: value(d, b)))[0]

    return F.transform(F.array(smallest), fill)[0]


def fingerprint(text: Column) -> Column:
    """The low byte of each bin as two hexadecimal digits; empty for a text without words."""
    packed = F.transform(
        shingle_hashes(text),
        lambda hashes: F.array_join(
            F.transform(_all_bins(_smallest_per_bin(hashes)), lambda v: F.lpad(F.hex(v.bitwiseAND(F.lit(255))), 2, "0")), ""
        ),
    )
    return F.lower(F.coalesce(F.get(packed, F.lit(0)), F.lit("")))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of the shingle sets behind two fingerprints, 0 to 1."""
    equal = F.size(
        F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: F.substring(a, 2 * i + 1, F.lit(2)) == F.substring(b, 2 * i + 1, F.lit(2)))
    )
    chance = 1 / 256
    estimate = F.greatest(F.lit(0.0), (equal / BINS - chance) / (1 - chance))
    return F.when((a == "") | (b == ""), (a == b).cast("double")).otherwise(estimate)
