"""Pack tokenised texts into as few fixed-length sequences as possible.

Lengths are small integers, so the packing is decided on counts of pieces by
length: a bounded table, however many documents there are.  The solver is bin
completion with branch and bound.  Pieces are then numbered within their length
and look their place up in the plan."""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hirelake.llm.storage import map_batches, number_within, slices

SEQUENCE_TOKENS = 2048
END_ID = 0
# The byte-level split into words, numbers, signs and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE_RUN = re.compile(r"\s (?:\s|\Z)")


class ChunkIds(dict):
    """Token ids, as little-endian 32-bit bytes, of text chunks that begin
    with a space; filled as chunks come up and emptied when it grows large."""

    def __init__(self, vocabulary: str, most: int = 300_000):
        super().__init__()
        self.most = most
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        with open(vocabulary, encoding="utf-8") as file:
            ids = json.load(file)["model"]["vocab"]
        ranks = {bytes(map(_byte_of_sign().__getitem__, token)): i for token, i in ids.items() if token not in self.special}
        self.merger = tiktoken.Encoding("chunks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, chunk: str) -> bytes:
        ids = np.array(self.merger.encode_ordinary(" " + chunk), dtype="<u4").tobytes()
        if len(self) < self.most and len(chunk) < 100:
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The same ids as the tokenizer file gives without special tokens added."""
        if any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        if SPACE_RUN.search(text):
            return np.array(self.merger.encode_ordinary(text), dtype="<u4").tobytes()
        # A single space always begins a new word, so chunks encode one by one.
        first, *rest = text.split(" ")
        head = np.array(self.merger.encode_ordinary(first), dtype="<u4").tobytes()
        return head + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=1)
def chunk_ids(vocabulary: str) -> ChunkIds:
    """One encoder a process, so that the next task finds the chunks known."""
    return ChunkIds(vocabulary)


def _byte_of_sign() -> dict[str, int]:
    """Byte-level vocabularies show printable bytes as themselves and the
    others as the code points from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(others)}


def cut_pieces(df: DataFrame, vocabulary: str, id_column: str, text: str, limit: int) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32``.  A
    document is its ids and an end id; the first piece takes what full pieces
    of ``limit`` tokens leave over."""

    def run(batches):
        ids_of = chunk_ids(vocabulary)
        for batch in slices(batches, 2000):
            rows, owner = [], []
            for i, body in enumerate(batch.column(1).to_pylist()):
                ids = ids_of.encode(body or "") + END_ID.to_bytes(4, "little")
                tokens = len(ids) // 4
                start, piece = 0, 0
                while start < tokens:
                    stop = start + ((tokens - start) % limit or limit)
                    rows.append((piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    owner.append(i)
                    start, piece = stop, piece + 1
            if len(ids_of) >= ids_of.most:
                ids_of.clear()
            piece, start, length, crc = np.array(rows, dtype=np.int64).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
                 pa.array(crc)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = df.schema[id_column].dataType.simpleString()
    rows = df.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"))
    return map_batches(rows, run, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def _covers(larger: tuple[int, ...], smaller: tuple[int, ...]) -> bool:
    """Whether the items of ``smaller`` fit into the items of ``larger`` as
    bins; then the fuller filling dominates the other."""
    if not smaller:
        return True
    item, rest = smaller[0], smaller[1:]
    return any(
        room >= item and _covers((*larger[:i], room - item, *larger[i + 1 :]), rest)
        for i, room in enumerate(larger) if room not in larger[:i]
    )


def completions(counts: dict[int, int], room: int, most: int = 4, steps: int = 400) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room`` from ``counts`` (number by length), the
    fullest first; best fit, largest piece first, is always among them."""
    lengths = sorted((n for n in counts if n <= room), reverse=True)
    found: list[tuple[int, ...]] = []
    left = steps

    def fill(at: int, room: int, chosen: tuple[int, ...], end: bool = True) -> bool:
        """Add pieces of the lengths from ``at`` on, all of one length in one
        step, so that the depth is the number of different lengths in a filling."""
        nonlocal left
        left -= 1
        for i in range(at, len(lengths)):
            n = lengths[i]
            if n <= room:
                end = False
                most_fit = min(counts[n], room // n)
                for k in range(most_fit, 0, -1):
                    # With fewer than fit, another would, so the filling isn't at its end.
                    if fill(i + 1, room - k * n, chosen + (n,) * k, k == most_fit) or left <= 0:
                        return True
        if end:
            found.append(chosen)
        return end and not room

    fill(0, room, ())
    found.sort(key=lambda c: (-sum(c), len(c)))
    kept: list[tuple[int, ...]] = []
    for c in found:
        if len(kept) < most and not any(len(k) + len(c) <= 8 and _covers(k, c) for k in kept):
            kept.append(c)
    return kept


def pack_lengths(counts: dict[int, int], limit: int, steps: int = 500) -> list[tuple[int, tuple[int, ...]]]:
    """Sequences as ``(how many, lengths in each)`` that hold ``counts`` pieces
    of each length.

    The largest piece left is completed by undominated fillings, the fullest
    first, each used as often as the counts allow.  The first descent is the
    best-fit solution and the first incumbent.  A branch is left once its
    waste rules out fewer sequences than the incumbent has; the search ends at
    the bound ``ceil(tokens / limit)`` or after ``steps`` fillings beyond the first
    solution."""
    tokens = sum(n * c for n, c in counts.items())
    bound = -(-tokens // limit)
    best: list[tuple[int, tuple[int, ...]]] = []
    fewest, used = float("inf"), 0
    stack = [(dict(counts), None, 0, 0)]  # what is left, the chain of fillings, sequences and waste so far
    while stack and fewest > bound and (not best or used < steps):
        left, chain, number, waste = stack.pop()
        if best:
            used += 1
            if tokens + waste > (fewest - 1) * limit:
                continue
        if not left:
            if number < fewest:
                fewest, best = number, []
                while chain:
                    chain, filling = chain
                    best.append(filling)
            continue
        top = max(left)
        after = dict(left)
        after[top] -= 1
        if not after[top]:
            del after[top]
        for filling in reversed(completions(after, limit - top)):
            whole = (top, *filling)
            need = Counter(whole)
            times = min(left[n] // k for n, k in need.items())
            rest = dict(left)
            for n, k in need.items():
                rest[n] -= k * times
                if not rest[n]:
                    del rest[n]
            stack.append((rest, (chain, (times, whole)), number + times, waste + times * (limit - sum(whole))))
    return best


def place_table(plan: list[tuple[int, tuple[int, ...]]]) -> np.ndarray:
    """Rows ``length, first position, first sequence, offset``, sorted: pieces of
    a length take the sequences of a filling in the order of their positions."""
    rows, taken, sequence = [], Counter(), 0
    for times, filling in plan:
        offset = 0
        for n in filling:
            rows.append((n, taken[n], sequence, offset))
            taken[n] += times
            offset += n
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def pack_documents(
    df: DataFrame, vocabulary: str, id_column: str = "doc_id", text: str = "text", limit: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Pack every row of ``df`` into sequences of at most ``limit`` tokens.

    ``vocabulary`` is the path of a byte-level tokenizer file that every
    executor can read.  Returns one row per piece: ``doc_id, piece, start,
    length, ids_crc32, sequence_id, offset``.  Null and empty texts are one
    end id.  Only documents over ``limit`` tokens are cut.  Repeated rows are
    packed each; an empty table gives an empty result; other columns are not read."""
    pieces = number_within(cut_pieces(df, vocabulary, id_column, text, limit), "length", "pieces")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    table = place_table(pack_lengths(counts, limit))
    at = pieces.columns.index("length"), pieces.columns.index("position")
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    columns = [pieces.columns.index(n) for n in names]

    def place(batches):
        keys = table[:, 0] << 44 | table[:, 1]
        for batch in batches:
            length, position = (batch.column(i).to_numpy() for i in at)
            row = table[np.searchsorted(keys, length << 44 | position, side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in columns), pa.array(row[:, 2] + position - row[:, 1]), pa.array(row[:, 3])],
                names=[*names, "sequence_id", "offset"],
            )

    kind = pieces.schema["doc_id"].dataType.simpleString()
    return map_batches(
        pieces, place,
        f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint",
    )
