"""Packing of tokenised documents into sequences of fixed length, by linear grouping and best fit.

Only lengths decide where a piece goes, and there are at most as many lengths as a sequence has tokens. So
the plan is made from the counts per length, whatever the size of the corpus, and documents are then put in
their places by their rank among the pieces of equal length.

The plan: lengths above a quarter of a sequence fall into groups of equal cardinality and are rounded up to
the longest of their group. The few rounded sizes are combined into the fullest configurations. Actual
lengths then take the rounded places, and short pieces fill the gaps, longest first, each in the tightest.

Defined results: a NULL or empty text is one piece of a single closing token; repeated rows are packed as
often as they occur; a NULL id is packed like any other; an empty table gives no rows.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobalt.llm.tables import col, read_corpus, stored

CAPACITY = 2048
CLOSING_ID = 0
GROUPS = 1024
# Pieces of up to this share of a sequence only fill gaps.
SMALL_SHARE = 4
# Pieces of one length that one task ranks, about.
RANKED_TOGETHER = 200_000
RANKS_FILE = "byte_bpe_50k.tiktoken"
# How the vocabulary's text is split before byte pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoding(ranks_path: str):
    """The byte-pair encoding whose token ranks are listed in ``ranks_path``.

    Tokens added to the vocabulary, such as the end-of-text mark, are read from the JSON file of the same name beside it.
    """
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.splitext(ranks_path)[0] + ".json", encoding="utf-8") as vocabulary:
        added = {token["content"]: token["id"] for token in json.load(vocabulary)["added_tokens"]}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)


class Tokenizer:
    """Token ids of whole texts by a :func:`load_encoding`; texts that it refuses go to the slower reference encoder.

    The fast encoder gives up on unbroken runs of about a million spaces or line breaks.
    """

    def __init__(self, ranks_path: str):
        self.fast, self.vocabulary, self.slow = load_encoding(ranks_path), os.path.splitext(ranks_path)[0] + ".json", None

    def ids(self, text: str) -> list[int]:
        try:
            return self.fast.encode(text, allowed_special="all")
        except ValueError:
            import tokenizers

            self.slow = self.slow or tokenizers.Tokenizer.from_file(self.vocabulary)
            return self.slow.encode(text, add_special_tokens=False).ids


def cut_pieces(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY, doc_id: str = "doc_id",
               text: str = "text", with_ids: bool = False) -> DataFrame:
    """Tokenised pieces: doc_id, piece, start, length, ids_crc32, and the token ``ids`` on request.

    A document is its tokens and a closing token. One longer than ``capacity`` is cut into pieces of that
    length, of which the first may be shorter.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = Tokenizer(ranks_path)
        for batch in batches:
            rows = []
            for key, body in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*tokenizer.ids(body or ""), CLOSING_ID], "<u4")
                first = (len(ids) - 1) % capacity + 1
                for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(0, end - capacity) if piece else 0
                    own = ids[start:end]
                    rows.append((key, piece, start, len(own), zlib.crc32(own.tobytes()), *([own.astype("int32")] if with_ids else [])))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])])

    return docs.select(col(doc_id).alias("doc_id"), col(text).alias("text")).mapInPandas(
        run, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long" + (", ids array<int>" if with_ids else ""))


def _fullest(largest: int, sizes: dict[int, int], capacity: int) -> dict[int, int]:
    """Of the available ``sizes`` (size to count), the multiset with ``largest`` that fills a sequence best."""
    room, reached, steps = capacity - largest, 1, []
    within = (1 << (room + 1)) - 1
    for size, count in sizes.items():
        for _ in range(min(count - (size == largest), room // size)):
            more = (reached | reached << size) & within
            if more == reached:
                break
            steps.append((size, reached))
            reached = more
    left, chosen = reached.bit_length() - 1, defaultdict(int, {largest: 1})
    for size, before in reversed(steps):
        if not before >> left & 1:
            chosen[size] += 1
            left -= size
    return dict(chosen)


def plan(counts: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS) -> pd.DataFrame:
    """Places for ``counts`` (length to number of pieces), as runs: length, rank, n, sequence, offset.

    The piece of that length with rank ``rank + i`` (from 0), i below ``n``, goes to ``sequence + i`` at ``offset``.
    """
    runs: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: runs of sequences (first, how many)
    opened = 0
    large = sorted((length for length in counts if length > capacity // SMALL_SHARE), reverse=True)
    per_group = -(-sum(counts[length] for length in large) // groups) or 1

    # Linear grouping: rounded size to its pieces, as runs (length, first rank, count), longest first.
    grouped: dict[int, list[tuple[int, int, int]]] = {}
    filled, size = per_group, 0
    for length in large:
        rank = 0
        while rank < counts[length]:
            if filled == per_group:
                filled, size = 0, length
            n = min(counts[length] - rank, per_group - filled)
            grouped.setdefault(size, []).append((length, rank, n))
            rank, filled = rank + n, filled + n
    left = {size: sum(n for *_, n in members) for size, members in grouped.items()}
    while left:
        largest = max(left)
        chosen = _fullest(largest, left, capacity)
        repeats = min(left[size] // n for size, n in chosen.items())
        # Actual pieces take the rounded places; a stretch of sequences ends where one of the lengths changes.
        slots = [size for size, n in chosen.items() for _ in range(n)]
        for size, n in chosen.items():
            left[size] -= n * repeats
            if not left[size]:
                del left[size]
        while repeats:
            taken, stretch = [], repeats
            for size in set(slots):
                stretch = min(stretch, grouped[size][0][2] // slots.count(size) or 1)
            for size in slots:
                members = grouped[size]
                length, rank, n = members[0]
                if n < stretch:  # a single sequence, filled across a change of length
                    stretch = n
                taken.append((size, length, rank))
                members[0] = (length, rank + stretch, n - stretch)
                if n == stretch:
                    members.pop(0)
            offset = 0
            for _, length, rank in taken:
                runs.append((length, rank, stretch, opened, offset))
                offset += length
            if offset < capacity:
                gaps[capacity - offset].append((opened, stretch))
            opened, repeats = opened + stretch, repeats - stretch

    # Best fit: the tightest gap for each short piece, longest first.
    present = sum(1 << gap for gap in gaps)
    for length in sorted((length for length in counts if length <= capacity // SMALL_SHARE), reverse=True):
        rank = 0
        while rank < counts[length]:
            fitting = present >> length << length
            if not fitting:
                n = -(-(counts[length] - rank) // (capacity // length))
                gaps[capacity].append((opened, n))
                opened, present = opened + n, present | 1 << capacity
                continue
            gap = (fitting & -fitting).bit_length() - 1
            first, n = gaps[gap].pop()
            placed = min(n, counts[length] - rank)
            if placed < n:
                gaps[gap].append((first + placed, n - placed))
            if not gaps[gap]:
                present ^= 1 << gap
            runs.append((length, rank, placed, first, capacity - gap))
            if gap > length:
                gaps[gap - length].append((first, placed))
                present |= 1 << gap - length
            rank += placed
    return pd.DataFrame(runs, columns=["length", "rank", "n", "sequence", "offset"])


def place(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (a stored table with doc_id, piece and length) with ``sequence_id`` and ``offset``.

    Ranks within a length are counted in slices, so a length that most pieces have is shared among tasks.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    runs = plan(counts, capacity).sort_values(["length", "rank"])
    slices = 1 + max(counts.values(), default=0) // RANKED_TOGETHER
    sliced = pieces.withColumn("__slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slices)))
    before = sliced.groupBy("length", "__slice").agg(F.count(F.lit(1)).alias("n")).select(
        "length", "__slice", (F.sum("n").over(Window.partitionBy("length").orderBy("__slice")) - F.col("n")).alias("__before"))
    own = F.row_number().over(Window.partitionBy("length", "__slice").orderBy("doc_id", "piece", "ids_crc32")) - 1
    ranked = sliced.withColumn("__own", own).join(before, ["length", "__slice"]).withColumn("__rank", F.col("__before") + F.col("__own"))
    # Length and rank in one number, to search all runs at once.
    step = max(counts.values(), default=0) + 1
    starts = (runs["length"] * step + runs["rank"]).to_numpy("int64")
    first, sequence, offset = (runs[c].to_numpy("int64") for c in ("rank", "sequence", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def where(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(starts, length.to_numpy("int64") * step + rank.to_numpy("int64"), side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[run] + rank.to_numpy("int64") - first[run], "offset": offset[run]})

    return ranked.withColumn("__at", where("length", "__rank")).select(*pieces.columns, "__at.sequence_id", "__at.offset")


def pack(docs: DataFrame, ranks_path: str | None = None, capacity: int = CAPACITY, doc_id: str = "doc_id",
         text: str = "text", with_ids: bool = False) -> DataFrame:
    """All documents as pieces with their places: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    ``ranks_path`` defaults to the byte-pair ranks in the folder that ``TOKENIZER_DIR`` names; every executor
    reads them and the JSON file of the same name. With ``with_ids`` each piece also carries its token ids.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return place(stored(cut_pieces(docs, ranks_path, capacity, doc_id, text, with_ids), "token-pieces"), capacity)


def token_sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves, from pieces packed ``with_ids``: sequence_id and ids, at most one capacity long."""
    return packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("p")).select(
        "sequence_id", F.flatten(F.transform("p", lambda p: p.ids)).alias("ids"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    return pack(read_corpus(spark, folder, "documents"))
