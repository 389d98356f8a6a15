"""Document fingerprints as invertible Bloom lookup sketches of paragraph digests.

Two sketches subtract cell by cell. What both documents hold cancels out, and peeling
the rest gives back the digests of the paragraphs that differ.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Each digest goes to one cell in each of three rows of a fingerprint.
ROWS, WIDTH = 3, 8
#: When two versions are compared: cells for each digest in a row, rows that nearly always do, and rows after which an error is raised.
CELLS, FIRST_ROWS, MOST_ROWS = 4, 4, 60
#: A place is a cell's number and, in its lower bits, an item's position.
SPAN_BITS = 32
SPAN = 1 << SPAN_BITS
DIGESTS = "array<struct<digest:long,n:long>>"
PARAGRAPH_END = r"(?=[\t\n\r ])(?:[\r\n]+|(?<=[.!?])[ \t]+)"  # looks at one character first, which is quicker
#: Scripts written without spaces: South-East Asian ones, then Chinese, Japanese and their neighbours.
UNSPACED = r"\u0E00-\u0FFF\u1000-\u109F\u1780-\u17FF\u2E80-\uD7FF\uF900-\uFAFF\uFF00-\uFFEF\x{20000}-\x{3FFFF}"
SPACED = rf"[!-~[^\s{UNSPACED}]]"  # the first range is in the second one too, but quicker to tell
#: A word with the white space around it. Characters count alone in unspaced scripts and in runs of over 32.
WORD = rf"\s*+(?:{SPACED}{{1,32}}+(?!{SPACED})|\S)|\s++"
#: A paragraph is cut where the hash of the last four words is a multiple of ``CUT``, and after ``LONGEST`` words without such a place.
CUT, LONGEST = 16, 32


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once even where ``use`` needs it for each item of an array.

    The last step of an aggregate over nothing gets the value as it is; ``transform`` would copy what ``use`` returns.
    """
    return F.aggregate(F.array(), value, lambda value, _: value, use)


def _stretches(paragraph: Column) -> Column:
    """Hashes of a paragraph's stretches. Where it is cut depends on the words there, so an edit moves few cuts."""

    def hashed(words: Column) -> Column:
        last = F.size(words)
        here = lambda i: F.xxhash64(*[F.get(words, i - back) for back in (4, 3, 2, 1)])
        ends = F.filter(F.sequence(F.lit(1), last), lambda i: (i == last) | (F.pmod(here(i), F.lit(CUT)) == 0))
        return _with(ends, lambda ends: F.flatten(F.transform(ends, lambda end, k: cut(words, F.coalesce(F.get(ends, k - 1), F.lit(0)), end))))

    def cut(words: Column, start: Column, end: Column) -> Column:
        starts = F.sequence(start, end - 1, F.lit(LONGEST))
        return F.transform(starts, lambda at: F.xxhash64(F.array_join(F.slice(words, at + 1, F.least(F.lit(LONGEST), end - at)), "")))

    return _with(F.regexp_extract_all(paragraph, F.lit(WORD), F.lit(0)), hashed)


def paragraph_digests(text: Column) -> Column:
    """Distinct 64-bit hashes of a text's paragraphs, which end with a line or a sentence. Null is empty.

    Long paragraphs give several hashes, each of ``LONGEST`` words at most, so that an edit leaves the others as they are.
    """
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END), lambda p: p != "")
    return F.array_distinct(F.flatten(F.transform(parts, _stretches)))


def _signed(digests: Column, sign: int) -> Column:
    empty = F.array().cast("array<long>")
    return F.transform(F.coalesce(digests, empty), lambda d: F.struct(d.alias("digest"), F.lit(sign).cast("long").alias("n")))


def _item(items: Column, place: Column) -> Column:
    return F.get(items, place.bitwiseAND(F.lit(SPAN - 1)).cast("int"))


def _cells(items: Column, places: Column, shape: Callable[[Column, Column], Column]) -> Column:
    """``shape(cell, its places)`` for each cell that holds items, by number. A place is the cell's number times ``SPAN`` plus an item's position.

    Counts add up; digests and their hashes (``mark``) are joined by exclusive or. Sorted places lie cell by cell, so an item
    costs the same in a sketch of any width. ``places`` must not be empty.
    """
    number = lambda place: F.shiftright(place, SPAN_BITS)
    zero = F.lit(0).cast("long")
    empty = F.struct(zero.alias("n"), zero.alias("digest"), zero.alias("mark"))

    def add(cell: Column, place: Column) -> Column:
        digest = _item(items, place)["digest"]
        return F.struct(
            (cell["n"] + _item(items, place)["n"]).alias("n"),
            cell["digest"].bitwiseXOR(digest).alias("digest"),
            cell["mark"].bitwiseXOR(F.xxhash64(digest)).alias("mark"),
        )

    def cut(places: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(places) - 1), lambda i: (i == 0) | (number(F.get(places, i)) != number(F.get(places, i - 1))))
        held = lambda starts, at, k: F.slice(places, at + 1, F.coalesce(F.get(starts, k + 1), F.size(places)) - at)
        summed = lambda held: F.aggregate(held, empty, add, lambda cell: shape(cell, held))
        return _with(starts, lambda starts: F.transform(starts, lambda at, k: _with(held(starts, at, k), summed)))

    return _with(F.sort_array(places), cut)


def fingerprint(digests: Column) -> Column:
    """A document's sketch as hexadecimal text, each cell with its number and count first; empty without paragraphs."""

    def places(item: Column, i: Column) -> Column:
        spread = F.xxhash64(item["digest"], F.lit(0))
        cell = lambda row: F.shiftright(spread, 16 * row).bitwiseAND(F.lit(WIDTH - 1)) + row * WIDTH
        return F.array(*(cell(row) * SPAN + i for row in range(ROWS)))

    def shown(cell: Column, held: Column) -> Column:
        number = F.shiftright(held[0], SPAN_BITS)
        return F.concat(F.lpad(F.hex(number), 2, "0"), F.lpad(F.hex(cell["n"]), 8, "0"), F.lpad(F.hex(cell["digest"]), 16, "0"))

    text = lambda items: F.array_join(_cells(items, F.flatten(F.transform(items, places)), shown), "")
    return _with(_signed(digests, 1), lambda items: F.when(F.size(items) == 0, "").otherwise(text(items)))


def difference(left: Column, right: Column) -> Column:
    """The digests that only one of two versions has, each with ``n``: 1 for the left one's, -1 for the right one's.

    The versions' sketches are subtracted and peeled row by row, each row with ``CELLS`` cells for each digest that is
    still in it. What both versions hold cancels out, and a digest alone in its cell is known. Both are taken out of
    the rows that follow, where they may leave others alone. All happens within the row of the table. Null arrays count as empty.
    """

    def peel(state: Column, salt: Column) -> Column:
        items = state["left"]
        place = lambda item, i: F.pmod(F.xxhash64(item["digest"], salt), F.size(items) * CELLS) * SPAN + i
        alone = lambda cell: (F.abs(cell["n"]) == 1) & (F.xxhash64(cell["digest"]) == cell["mark"])
        cancelled = lambda cell: (cell["n"] == 0) & (cell["digest"] == 0) & (cell["mark"] == 0)
        tried = lambda cell, held: F.struct(
            cell["digest"].alias("digest"),
            cell["n"].alias("n"),
            F.when(~(alone(cell) | cancelled(cell)), F.transform(held, lambda place: _item(items, place))).alias("mixed"),
        )
        known = lambda cells: F.filter(cells, lambda c: c["mixed"].isNull() & (c["n"] != 0))
        peeled = lambda cells: F.struct(
            F.concat(state["found"], F.transform(known(cells), lambda c: F.struct(c["digest"].alias("digest"), c["n"].alias("n")))).alias("found"),
            F.flatten(F.filter(F.transform(cells, lambda c: c["mixed"]), lambda m: m.isNotNull())).alias("left"),
        )
        return F.when(F.size(items) == 0, state).otherwise(_with(_cells(items, F.transform(items, place), tried), peeled))

    start = F.struct(F.array().cast(DIGESTS).alias("found"), F.concat(_signed(left, 1), _signed(right, -1)).alias("left"))
    rows = lambda state, first, end: F.aggregate(F.sequence(F.lit(first), F.lit(end - 1)), state, peel)
    more = lambda state: F.when(F.size(state["left"]) == 0, state).otherwise(rows(state, FIRST_ROWS, MOST_ROWS))
    end = _with(rows(start, 0, FIRST_ROWS), more)  # each row copies the state, also when nothing is left
    failed = F.raise_error(F.lit(f"digests are left after {MOST_ROWS} rows: does a version hold one twice?")).cast(DIGESTS)
    return _with(end, lambda end: F.when(F.size(end["left"]) == 0, end["found"]).otherwise(failed))


def likeness(left: Column, right: Column) -> Column:
    """Shared paragraphs over all paragraphs of two documents, from their digests; 1 where both have none."""
    n = F.size(left) + F.size(right)
    return _with(F.size(difference(left, right)), lambda apart: F.coalesce((n - apart) / F.nullif(n + apart, F.lit(0)), F.lit(1.0)).cast("double"))
