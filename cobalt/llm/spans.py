"""Matches of patterns in texts with their places, in time that grows with the text alone, however many matches it has."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cobalt.llm.words import total

SPAN = "struct<start:int,end:int,value:string>"
# Code points per block of a text cut up for quick access.
BLOCK_CHARS = 1000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often ``body`` uses it, inside other lambdas too."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _totals_before(numbers: Column) -> Callable[[Column], Column]:
    """For an array held in a struct with its block length and the totals before each block: the total before a position."""
    return lambda i: F.get(numbers.before, (i / numbers.block).cast("int")) + total(
        F.slice(numbers.own, (i - i % numbers.block + 1).cast("int"), (i % numbers.block).cast("int")), "int")


def _with_totals(numbers: Column, body: Callable[[Callable[[Column], Column]], Column]) -> Column:
    """``body`` of a function that gives the total of all ``numbers`` before a position.

    Totals are added up within blocks and over blocks, so no position takes time in proportion to the array.
    """
    block = lambda own: F.ceil(F.cbrt(F.size(own).cast("double"))).cast("int") + 1
    held = lambda own: let(F.struct(own.alias("own"), block(own).alias("block")), lambda s: let(
        F.transform(F.sequence(F.lit(0), (F.size(s.own) / s.block).cast("int")), lambda b: total(F.slice(s.own, b * s.block + 1, s.block), "int")),
        lambda sums: F.struct(s.own.alias("own"), s.block.alias("block"), F.transform(sums, lambda _, b: total(F.slice(sums, F.lit(1), b), "int")).alias("before"))))
    return let(numbers, lambda own: let(held(own), lambda s: body(_totals_before(s))))


def find(text: Column, pattern: Column | str) -> Column:
    """Leftmost non-overlapping matches as an array of (start, end, value), end exclusive; positions count code points."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    # What lies between matches gives their positions.
    parts = F.struct(F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap)).alias("gaps"),
                     F.regexp_extract_all(text, pattern, F.lit(0)).alias("hits"))

    def spans(p: Column) -> Column:
        lengths = F.transform(p.hits, lambda hit, i: F.get(p.gaps, i) + F.length(hit))
        span = lambda start, hit: F.struct(start.alias("start"), (start + F.length(hit)).alias("end"), hit.alias("value"))
        return _with_totals(lengths, lambda before: F.transform(p.hits, lambda hit, i: span(before(i) + F.get(p.gaps, i), hit)))

    return let(parts, spans).cast(f"array<{SPAN}>")


def in_blocks(text: Column) -> Column:
    """``text`` as an array of blocks for :func:`part`."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))


def part(blocks: Column, start: Column, n: Column) -> Column:
    """``n`` code points (at most a block's) from ``start`` on, without reading the text before them."""
    at = F.floor(start / BLOCK_CHARS).cast("int")
    return F.substring(F.concat(F.coalesce(F.get(blocks, at), F.lit("")), F.coalesce(F.get(blocks, at + 1), F.lit(""))),
                       (start % BLOCK_CHARS + 1).cast("int"), n.cast("int"))
