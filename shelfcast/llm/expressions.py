"""Array and string expressions that scale near-linearly with text length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_BLOCK_SIZE = 256
_UTF32_BOM = b"\x00\x00\xfe\xff"


def null_to_empty(column: str) -> Column:
    """Cast the column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, avoiding per-element re-evaluation inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column, step: int = 1) -> Column:
    """Return ``range(0, count, step)`` as an array, which is empty if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1, F.lit(step))).otherwise(
        F.array()
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an array of non-negative integers.

    Appending to an array copies it, so the scan runs within blocks and then over the block totals.
    """

    def scan(numbers: Column) -> Column:
        return F.aggregate(
            numbers,
            F.array(F.lit(0)).cast("array<int>"),
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )

    def apply_block_offsets(blocks: Column) -> Column:
        offsets = scan(F.transform(blocks, lambda block: F.element_at(block, -1)))
        return F.zip_with(
            blocks,
            F.slice(offsets, 1, F.size(blocks)),
            lambda block, offset: F.transform(
                F.slice(block, 2, _SCAN_BLOCK_SIZE), lambda x: combine(offset, x)
            ),
        )

    def scan_blocks(numbers: Column) -> Column:
        starts = indices(F.size(numbers), _SCAN_BLOCK_SIZE)
        return F.transform(
            starts, lambda start: scan(F.slice(numbers, start + 1, _SCAN_BLOCK_SIZE))
        )

    return F.flatten(let(let(values, scan_blocks), apply_block_offsets))


def span(start: Column, end: Column) -> Column:
    """Build a struct for the zero-based, half-open range ``[start, end)``."""
    return F.struct(start.alias("start"), end.alias("end"))


def extract_spans(text: Column, spans: Column) -> Column:
    """Extract the substring for each span of code point offsets.

    ``substring`` scans UTF-8 from the start on every call, whereas UTF-32 allows random access.
    """

    def extract(utf32: Column, bounds: Column) -> Column:
        chunk = F.substring(
            utf32, 4 * bounds["start"] + 1, 4 * (bounds["end"] - bounds["start"])
        )
        return F.decode(F.concat(F.lit(_UTF32_BOM), chunk), "UTF-32")

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(spans, lambda s: extract(utf32, s)),
    )
