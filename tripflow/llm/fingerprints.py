"""Document fingerprints that tell how far two versions of a text differ.

A text is the set of its passages (lines, divided at sentence ends), each
hashed to a 64-bit mark.  A fingerprint is a small invertible Bloom lookup
sketch of the marks: four rows of eight cells, where every mark is counted in
one cell of each row and mixed into the cell's key and check by exclusive or.
Subtracting two fingerprints cell by cell leaves only the marks in which the
texts differ.  A cell with a single mark left gives it away; taking that mark
out of its other cells lays bare further ones, until all are recovered.

When too many marks differ, that stops early.  The comparison then retries
with a sketch eight times larger, in eight parts that each hold the marks with
the same next three bits, and only parts that fail again are enlarged further.

Everything is a column expression, so it runs inside Spark's own operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS, CELLS = 4, 8      # three bits of a mark choose its cell in each row
ENLARGEMENTS = 7        # enough for texts of millions of passages
PASSAGE_END = r"(?<=[.!?])\s+|\n+"

_CHECK = "(xxhash64({0}) & 65535L)"
# A cell takes the marks whose bits under its mask have the wanted value.
_PLACES = "array({})".format(", ".join(
    f"named_struct('mask', {7 << 3 * row}L, 'want', {cell << 3 * row}L)"
    for row in range(ROWS) for cell in range(CELLS)))


def _cell(n: str, key: str, check: str, place: str) -> str:
    return (f"named_struct('n', {n}, 'key', {key}, 'check', {check}, "
            f"'mask', {place}.mask, 'want', {place}.want)")


def passage_marks(text: Column) -> Column:
    """Distinct 64-bit marks of a text's passages; a null or empty text has one empty passage."""
    passages = F.split(F.coalesce(text.cast("string"), F.lit("")), PASSAGE_END, -1)
    return F.array_distinct(F.transform(passages, lambda passage: F.xxhash64(passage)))


def _mixed(marks: str, value: str) -> str:
    return f"aggregate({marks}, 0L, (total, x) -> total ^ {value})"


def _sketch(more: str, less: str | None = None) -> str:
    """Cells of the marks ``more``, with the marks ``less`` subtracted."""
    def own(marks: str) -> str:
        return f"filter({marks}, x -> (x & p.mask) = p.want)"

    fields, both, count = f"'more', {own(more)}", "own.more", "size(own.more)"
    if less:
        fields += f", 'less', {own(less)}"
        both, count = "concat(own.more, own.less)", "size(own.more) - size(own.less)"
    cell = _cell(count, _mixed(both, "x"), _mixed(both, _CHECK.format("x")), "p")
    return f"transform({_PLACES}, p -> transform(array(named_struct({fields})), own -> {cell})[0])"


def _recovered(cells: str) -> str:
    """Number of marks that can be recovered from cells; null if some stay hidden."""
    single = f"filter(s.cells, c -> abs(c.n) = 1 AND c.check = {_CHECK.format('c.key')})"
    taken = _cell("c.n - x.n", "c.key ^ x.key", f"c.check ^ {_CHECK.format('x.key')}", "c")
    # Once a round finds nothing, the remaining ones only pass the cells on.
    return f"""aggregate(sequence(1, {ROWS * CELLS}),
        named_struct('cells', {cells}, 'found', 0, 'ended', false),
        (s, round) -> IF(s.ended, s, transform(
            array(array_distinct(transform({single}, c -> named_struct('key', c.key, 'n', c.n)))),
            bare -> IF(size(bare) = 0,
                named_struct('cells', s.cells, 'found', s.found, 'ended', true),
                named_struct('cells', transform(s.cells, cell -> aggregate(
                    filter(bare, x -> (x.key & cell.mask) = cell.want), cell, (c, x) -> {taken})),
                    'found', s.found + size(bare), 'ended', false)))[0]),
        s -> IF(exists(s.cells, c -> c.n != 0 OR c.key != 0L OR c.check != 0L),
                CAST(NULL AS INT), s.found))"""


def _enlarged(more: str, less: str, level: int = 1) -> str:
    """Number of marks in which two sets differ, from eight sketches instead of one."""
    part, bits = f"part{level}", 3 * (ROWS + level - 1)
    found = _recovered(_sketch(f"{part}.more", f"{part}.less"))
    if level < ENLARGEMENTS:
        rest = _enlarged(f"{part}.more", f"{part}.less", level + 1)
    else:
        # Marks alike in all bits that choose cells are never told apart; what is left is compared.
        rest = " + ".join(f"size(array_except({part}.{a}, {part}.{b}))"
                          for a, b in (("more", "less"), ("less", "more")))
    found = f"coalesce({found}, {rest})"
    own = f"filter({{}}, x -> (x & {7 << bits}L) = p)"
    wanted = ", ".join(f"{value << bits}L" for value in range(8))
    return f"""aggregate(transform(transform(array({wanted}), p ->
        named_struct('more', {own.format(more)}, 'less', {own.format(less)})), {part} -> {found}),
        0, (total, d) -> total + d)"""


def _written(cells: str) -> str:
    return f"""base64(unhex(array_join(transform({cells}, c -> concat(
        lpad(hex(CAST(c.n & 65535 AS BIGINT)), 4, '0'), lpad(hex(c.key), 16, '0'),
        lpad(hex(c.check), 4, '0'))), '')))"""


def compare_versions(versions: DataFrame, first: str, others: list[str]) -> DataFrame:
    """Fingerprint versions of texts and compare the first with each other one.

    The named columns hold each version's ``passage_marks``.  They are replaced
    by ``<name>_fingerprint``, the sketch as base64 text (equal texts have equal
    ones), and for the others ``<name>_likeness``: passages in common over
    passages in either, from 0 to 1.  Null marks give null results.  Other
    columns stay.
    """
    names = [first, *others]
    kept = [c for c in versions.columns if c not in names]
    sketched = versions.withColumns({f"{name}_cells": F.expr(_sketch(name))
                                     for name in names})
    differing = {}
    for name in others:
        left = f"""zip_with({first}_cells, {name}_cells,
            (a, b) -> {_cell("a.n - b.n", "a.key ^ b.key", "a.check ^ b.check", "a")})"""
        differing[f"{name}_differing"] = F.expr(
            f"coalesce({_recovered(left)}, {_enlarged(first, name)})")
    sizes = {name: F.size(first) + F.size(name) for name in others}
    return sketched.withColumns(differing).select(
        *kept,
        *[F.expr(_written(f"{name}_cells")).alias(f"{name}_fingerprint") for name in names],
        *[((sizes[name] - F.col(f"{name}_differing")) / (sizes[name] + F.col(f"{name}_differing")))
          .alias(f"{name}_likeness") for name in others])
