"""Order MinHash fingerprints: likeness that falls with the edit distance of two texts.

A text is its runs of two words, each numbered by occurrence, so that repeats count. Every numbered run
has one hash on a circle with ``SKETCHES`` equal arcs. From the start of each arc the next two hashes
are taken (a permutation of the hashes for each arc, as if the circle were turned), put in text order and
hashed as a pair. Two texts agree on a pair if they share both runs and their order.

Everything is array functions inside one row, linear in the text apart from two sorts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.llm.text import let

ARC_BITS = 6
SKETCHES = 1 << ARC_BITS
# A run is one long: its hash above, its word position in the low bits.
POSITION_BITS = 28
_POSITION_MASK = (1 << POSITION_BITS) - 1


def _packed(value: Column, position: Column) -> Column:
    return F.shiftleft(value, POSITION_BITS).bitwiseOR(position.cast("long"))


def _arc(run: Column) -> Column:
    """0 for the lowest hashes, ``SKETCHES`` - 1 for the highest."""
    return (F.shiftright(run, 64 - ARC_BITS) + SKETCHES // 2).cast("int")


def _numbered_runs(words: Column) -> Column:
    """Hashes of (run, occurrence), in order. A text of n words has n runs; the first is its first word."""
    runs = F.sort_array(F.transform(words, lambda w, i: _packed(F.xxhash64(w, F.get(words, i - 1)), i)))

    def number(runs: Column) -> Column:
        def starts_group(i: Column) -> Column:
            before = F.shiftright(F.get(runs, i - 1), POSITION_BITS)
            return (i == 0) | (F.shiftright(runs[i], POSITION_BITS) != before)

        firsts = F.filter(F.sequence(F.lit(0), F.size(runs) - 1), starts_group)
        counts = let(firsts, lambda f: F.flatten(F.transform(
            f, lambda start, g: F.sequence(F.lit(1), F.coalesce(F.get(f, g + 1), F.size(runs)) - start)
        )))
        return let(counts, lambda c: F.sort_array(F.transform(
            runs, lambda run, i: _packed(F.xxhash64(F.shiftright(run, POSITION_BITS), c[i]), run.bitwiseAND(_POSITION_MASK))
        )))

    return let(runs, number)


def _pairs(runs: Column) -> Column:
    """One pair hash for each arc."""
    # Only the two lowest runs of an arc can follow the start of an arc.
    low = F.filter(runs, lambda run, i: (i < 2) | (_arc(run) != _arc(F.get(runs, i - 2))))

    def pick(low: Column) -> Column:
        # Run i comes first for the arcs after the one of the run before it, up to its own.
        def arcs_led(run: Column, i: Column) -> Column:
            return F.array_repeat(i, _arc(run) - F.coalesce(_arc(F.get(low, i - 1)), F.lit(-1)))

        last = SKETCHES - 1 - _arc(F.element_at(low, -1))
        leaders = F.concat(F.flatten(F.transform(low, arcs_led)), F.array_repeat(F.lit(0), last))

        def pair(i: Column) -> Column:
            a, b = low[i], low[(i + 1) % F.size(low)]
            a_first = a.bitwiseAND(_POSITION_MASK) <= b.bitwiseAND(_POSITION_MASK)
            a, b = F.shiftright(a, POSITION_BITS), F.shiftright(b, POSITION_BITS)
            return F.when(a_first, F.xxhash64(a, b)).otherwise(F.xxhash64(b, a)).bitwiseAND(0x7FFFFFFF).cast("int")

        return F.transform(leaders, pair)

    return let(low, pick)


def sketch(text: Column) -> Column:
    """``SKETCHES`` ints. Null counts as empty, and an empty text is one empty word; equal texts have equal sketches."""
    words = F.split(F.coalesce(text, F.lit("")), r"\s+")
    return let(let(words, _numbered_runs), _pairs)


def likeness(a: Column, b: Column) -> Column:
    """The share of equal pairs of two sketches, 0 to 1."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.lit(float(SKETCHES))


def as_string(pairs: Column) -> Column:
    """A sketch as fixed-width hexadecimal digits."""
    return F.array_join(F.transform(pairs, lambda p: F.lpad(F.hex(p), 8, "0")), "")
