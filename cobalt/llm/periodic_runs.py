"""Periodic runs in texts: stretches of words that repeat with a fixed period, as broken generators and crawlers make.

A run is a stretch of words in which each word equals the one ``period`` words on, as long as it can be on both sides.
Runs of ``MIN_LENGTH`` words and ``MIN_REPEATS`` periods count. Collapsing a text leaves the first period of every run.

Method: Ukkonen's algorithm builds the suffix trees of the words and of their reversal. A walk round each tree notes the
order of its leaves and the least depth passed between neighbours, so how far two places agree, forwards or backwards,
is the least of a range of depths: two look-ups in a table. Every run contains a Lyndon word of the length of its period that reaches
from some place to the next smaller, or next greater, suffix. Each such root is extended in both directions.

All but repetitive stretches are set aside first. In a run as above any place lies in a sequence of
``MIN_LENGTH * (1 - 1 / MIN_REPEATS)`` words that the text holds again; no run crosses a place without one.

Each text is one row's work; memory grows with its longest repetitive stretch. Defined results: NULL, empty and blank texts
have no runs and collapse to the empty text; repeated rows give repeated results; any id will do, NULL included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobalt.llm.tables import col, free_name

MIN_LENGTH = 24
MIN_REPEATS = 3
_RESULT = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def suffix_order(symbols: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes in ascending order, and how many symbols each shares with the one before it.

    ``symbols`` are positive numbers. Inner nodes are numbered from 0, the root; a leaf is the complement of its start.
    """
    s = [*symbols, 0]
    n = len(s)
    first, last, link, kids = [0], [0], [0], [{}]
    leaf_edge = [0] * n
    node = edge = length = waiting = 0
    for i, symbol in enumerate(s):
        waiting += 1
        open_node = 0
        while waiting:
            if not length:
                edge = i
            head = s[edge]
            below = kids[node]
            child = below.get(head)
            if child is None:
                leaf_edge[i - waiting + 1] = i
                below[head] = ~(i - waiting + 1)
                if open_node:
                    link[open_node] = node
                    open_node = 0
            else:
                start = leaf_edge[~child] if child < 0 else first[child]
                if child >= 0 and length >= last[child] - start:
                    edge += last[child] - start
                    length -= last[child] - start
                    node = child
                    continue
                next_symbol = s[start + length]
                if next_symbol == symbol:
                    length += 1
                    if open_node:
                        link[open_node] = node
                    break
                middle = len(first)
                first.append(start)
                last.append(start + length)
                link.append(0)
                leaf_edge[i - waiting + 1] = i
                kids.append({symbol: ~(i - waiting + 1), next_symbol: child})
                below[head] = middle
                if child < 0:
                    leaf_edge[~child] = start + length
                else:
                    first[child] = start + length
                if open_node:
                    link[open_node] = middle
                open_node = middle
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    order, shared = [], []
    todo = [(0, 0, 0)]  # node, depth of its parent, least depth since the last leaf
    while todo:
        node, depth, least = todo.pop()
        if node < 0:
            order.append(~node)
            shared.append(least)
            continue
        depth += last[node] - first[node]
        below = kids[node]
        ordered = sorted(below, reverse=True)
        lowest = ordered.pop()
        for symbol in ordered:
            todo.append((below[symbol], depth, depth))
        todo.append((below[lowest], depth, least))
    return np.array(order, "int64"), np.array(shared, "int64")


class Agreement:
    """How many symbols the suffixes from two places have in common, for arrays of places."""

    def __init__(self, order: np.ndarray, shared: np.ndarray):
        self.rank = np.empty(len(order), "int64")
        self.rank[order] = np.arange(len(order))
        self.least = [shared.astype("int32")]
        while 2 << len(self.least) - 1 <= len(shared):
            half = 1 << len(self.least) - 1
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp(high - low)[1] - 1
        result = np.empty(len(a), "int64")
        for k in np.unique(level):
            at = level == k
            result[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k)])
        return result


def _next_above(rank: list[int]) -> list[int]:
    """For each place, the next one with a greater value; the end where there is none."""
    found, open_places = [len(rank)] * len(rank), []
    for i, value in enumerate(rank):
        while open_places and rank[open_places[-1]] < value:
            found[open_places.pop()] = i
        open_places.append(i)
    return found


def runs_of(symbols: list[int], min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """All runs among ``symbols`` (positive numbers) as (start, length, smallest period), in order."""
    n = len(symbols)
    if n < max(min_length, min_repeats):
        return []
    forward, backward = Agreement(*suffix_order(symbols)), Agreement(*suffix_order(symbols[::-1]))
    # The closing symbol is the smallest of all: it ends the roots that no smaller suffix ends.
    rank = forward.rank
    ends = np.concatenate([_next_above((-rank).tolist())[:n], _next_above(rank[:n].tolist())])
    begin = np.tile(np.arange(n), 2)
    period = ends - begin
    fits = (ends < n) & (period * min_repeats <= n)
    begin, period = begin[fits], period[fits]
    start = begin - backward(n - begin, n - begin - period)
    end = begin + period + forward(begin, begin + period)
    length = end - start
    counts = (length >= min_length) & (length >= min_repeats * period)
    smallest: dict[tuple[int, int], int] = {}
    for place in zip(start[counts].tolist(), length[counts].tolist(), period[counts].tolist()):
        smallest[place[:2]] = min(place[2], smallest.get(place[:2], place[2]))
    return sorted((*place, p) for place, p in smallest.items())


def _repetitive(hashes: np.ndarray, width: int, min_length: int) -> list[tuple[int, int]]:
    """Stretches of places that lie in a sequence of ``width`` words found again in the text."""
    windows, covers = hashes.astype("uint64"), 1
    value = windows
    while covers < width:
        step = min(covers, width - covers)
        value = value[:-step] * np.uint64(0x9E3779B97F4A7C15) ^ (value[step:] >> np.uint64(7)) + value[step:] * np.uint64(0xC2B2AE3D27D4EB4F)
        covers += step
    order = np.argsort(value)
    again = value[order[1:]] == value[order[:-1]]
    if not again.any():
        return []
    change = np.zeros(len(hashes) + 1, "int64")
    held = np.union1d(order[1:][again], order[:-1][again])
    np.add.at(change, held, 1)
    np.add.at(change, held + width, -1)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], (np.cumsum(change)[:-1] > 0).astype("int8"), [0]])))
    return [(a, b) for a, b in edges.reshape(-1, 2).tolist() if b - a >= min_length]


def text_runs(text: str | None, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> tuple[list[tuple[int, int, int]], str]:
    """All runs of a text, counted in words, and the text without their repetitions."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    found: list[tuple[int, int, int]] = []
    if len(words) >= min_length:
        width = max(1, min_length - min_length // min_repeats)
        for a, b in _repetitive(np.fromiter(map(hash, words), "int64", len(words)), width, min_length):
            numbers: dict[bytes, int] = {}
            found += [(a + start, length, period) for start, length, period in runs_of(
                [numbers.setdefault(w, len(numbers) + 1) for w in words[a:b]], min_length, min_repeats)]
    if found:
        change = np.zeros(len(words) + 1, "int64")
        for start, length, period in found:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
    return found, b" ".join(words).decode("utf-8", "surrogatepass")


def runs(text: Column, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> Column:
    """Column expression for :func:`text_runs`: a struct of ``runs`` and ``collapsed``."""

    @F.pandas_udf(_RESULT)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            both = [text_runs(t, min_length, min_repeats) for t in texts]
            yield pd.DataFrame({"runs": [[{"start": s, "length": n, "period": p} for s, n, p in r] for r, _ in both],
                                "collapsed": [c for _, c in both]})

    return run(text)


def find_runs(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``docs`` with two more columns: ``runs``, an array of (start, length, period), and ``collapsed``, the text without repetitions."""
    names = [free_name(docs, n) for n in ("runs", "collapsed")]
    both = docs.withColumn("__found", runs(col(text), min_length, min_repeats))
    return both.select(*[col(c) for c in docs.columns], *[F.col(f"__found.{n}").alias(name) for n, name in zip(("runs", "collapsed"), names)])


def run_digests(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text: number of runs, the run repeated most often, and digests of all runs and of the collapsed text.

    Columns: doc_id, n_runs, start, length, period, exponent_milli (thousandths of length over period), runs_sha256 (of one
    line ``start,length,period`` per run), collapsed_sha256. Of runs repeated equally often, the first counts.
    """
    found = find_runs(docs.select(col(doc_id).alias("doc_id"), col(text).alias("text")))
    # length / period compared exactly, by cross products.
    better = lambda r, best: r.length * best.period > best.length * r.period
    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(better(r, best), r).otherwise(best))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    step = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"), F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
                        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
    return step.select("doc_id", "n_runs", "most.start", "most.length", "most.period",
                       F.floor(F.col("most.length") * 1000 / F.col("most.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
