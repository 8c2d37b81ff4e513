"""Document fingerprints that tell which paragraphs two versions do not share.

A fingerprint is an invertible Bloom lookup table: each paragraph's key is
added to one cell in each of three rows of cells, as a count and an
exclusive or. The cells of two versions are subtracted; what they share
cancels out. Cells that hold one key give it up, which frees others, until
all differing keys are found. If that fails, larger tables are tried.
Everything is a column expression, so documents stay where they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ROWS = 3
#: Cells in a row.
WIDTH = 16
#: Rounds of giving up keys; each frees a share of the cells that are left.
ROUNDS = 12
#: Keys for each block of a larger table, tried in turn.
RETRIES = (12, 6, 3)
_CELL = "struct<n: int, key: bigint>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _check(key: Column) -> Column:
    """The low 24 bits that belong to a key's high 40 bits."""
    return F.xxhash64(F.shiftrightunsigned(key, 24)).bitwiseAND(F.lit((1 << 24) - 1))


def paragraph_keys(text: Column) -> Column:
    """One key for each different paragraph (line with more than white space); null counts as empty.

    A key is a 40-bit hash followed by 24 bits that check it.
    """
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda p: p.rlike(r"\S"))

    def key(paragraph: Column) -> Column:
        return _let(F.xxhash64(paragraph).bitwiseAND(F.lit(-1 << 24)), lambda h: h.bitwiseOR(_check(h)))

    return F.array_distinct(F.transform(lines, key))


def _seats(key: Column, seed: int) -> Column:
    """The key's cell in each row."""
    mix = F.xxhash64(key, F.lit(seed))
    return F.array(*(F.shiftrightunsigned(mix, 16 * r).bitwiseAND(F.lit(WIDTH - 1)).cast("int") + WIDTH * r for r in range(ROWS)))


def _add(cells: Column, keys: Column, sign: int, seed: int) -> Column:
    """``cells`` after adding (1) or removing (-1) ``keys``, an array of ``(n, key)``."""
    seated = F.transform(keys, lambda k: F.struct(k.n.alias("n"), k.key.alias("key"), _seats(k.key, seed).alias("at")))
    return _let(seated, lambda all_: F.transform(cells, lambda cell, i: F.aggregate(
        F.filter(all_, lambda k: F.array_contains(k["at"], i)), cell,
        lambda c, k: F.struct((c.n + sign * k.n).alias("n"), c.key.bitwiseXOR(k.key).alias("key")))))


def sketch(keys: Column, seed: int = 0) -> Column:
    """The cells of a set of keys."""
    none = F.array_repeat(F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("key")), ROWS * WIDTH)
    return _add(none, F.transform(keys, lambda k: F.struct(F.lit(1).alias("n"), k.alias("key"))), 1, seed)


def fingerprint(cells: Column) -> Column:
    """The cells as text: each count and key in hexadecimal digits, empty cells as ``-``."""
    return F.array_join(F.transform(cells, lambda c: F.when((c.n == 0) & (c.key == 0), F.lit("-")).otherwise(
        F.concat(F.hex(c.n), F.lit("."), F.hex(c.key)))), "")


def _peel(left: Column, right: Column, seed: int) -> Column:
    """``(n, key)`` of the keys in one of two sketches only, n being 1 or -1; null if some can't be told."""
    cells = F.zip_with(left, right, lambda a, b: F.struct((a.n - b.n).alias("n"), a.key.bitwiseXOR(b.key).alias("key")))

    def single(cells: Column) -> Column:
        return F.array_distinct(F.filter(cells, lambda c: (F.abs(c.n) == 1) & (c.key.bitwiseAND(F.lit((1 << 24) - 1)) == _check(c.key))))

    def state(cells: Column, found: Column) -> Column:
        return _let(cells, lambda c: F.struct(c.alias("cells"), single(c).alias("next"), found.alias("found")))

    first = state(cells, F.array().cast(f"array<{_CELL}>"))
    last = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), first, lambda s, _: F.when(F.size(s["next"]) == 0, s).otherwise(
        state(_add(s["cells"], s["next"], -1, seed), F.concat(s["found"], s["next"]))))
    return _let(last, lambda s: F.when(F.forall(s["cells"], lambda c: (c.n == 0) & (c.key == 0)), s["found"]))


def _peel_blocks(left: Column, right: Column, per_block: int, seed: int) -> Column:
    """The same from a larger table: keys are dealt to blocks of cells by their hash."""
    blocks = F.ceil((F.size(left) + F.size(right)) / per_block).cast("int")

    def part(keys: Column, block: Column) -> Column:
        return F.filter(keys, lambda k: F.pmod(F.xxhash64(k, F.lit(-seed)), blocks) == block)

    found = F.transform(F.sequence(F.lit(0), F.greatest(blocks, F.lit(1)) - 1), lambda b: _peel(
        sketch(part(left, b), seed), sketch(part(right, b), seed), seed))
    return _let(found, lambda f: F.when(F.forall(f, lambda x: x.isNotNull()), F.flatten(f)))


def differing_keys(left: Column, right: Column, left_cells: Column, right_cells: Column) -> Column:
    """Keys that only one of two versions has, as ``(n, key)``: n is 1 for ``left`` and -1 for ``right``.

    Subtracts the two sketches; the keys themselves serve to build larger
    ones if that is not enough. Should all fail, the keys are compared.
    """
    def alone(a: Column, b: Column, n: int) -> Column:
        return F.transform(F.array_except(a, b), lambda k: F.struct(F.lit(n).alias("n"), k.alias("key")))

    return F.coalesce(_peel(left_cells, right_cells, 0),
                      *(_peel_blocks(left, right, size, seed) for seed, size in enumerate(RETRIES, 1)),
                      F.concat(alone(left, right, 1), alone(right, left, -1)))


def likeness(left: Column, right: Column, left_cells: Column, right_cells: Column) -> Column:
    """Share of the paragraphs of two versions that both have, 0 to 1; two versions without any are alike."""
    both = F.size(left) + F.size(right)
    apart = F.size(differing_keys(left, right, left_cells, right_cells))
    return F.when(both == 0, F.lit(1.0)).otherwise(1.0 - apart / both)
