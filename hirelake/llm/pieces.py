"""Encode and decode texts with a SentencePiece model by shared-prefix Viterbi.

A text falls into marked words: white-space marks and the signs up to the next one.
No piece crosses them, so each distinct word is encoded once.  Sorted, they are the
paths of a trie in depth-first order, and a word keeps the forward scores of the
prefix that it shares with the word before.

To every place leads the path with the best sum of piece scores.  In a unigram model
any pieces may follow each other.  In a model of merges, two may do so only if merging
their signs gives these two pieces again, which rules out all paths that merging the
whole word would not take."""

from __future__ import annotations

import math
import re
from array import array
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hirelake.llm.storage import map_batches, slices

MARK = "▁"
PAIR = 1 << 24  # piece numbers are below
NOTHING = PAIR - 1  # stands before the first piece
UNKNOWN_COST = 10.0  # by which a sign outside the vocabulary scores below the worst piece
MARKED_WORD = re.compile(f"{MARK}*[^{MARK}\n]+|{MARK}+|\n")


class PieceEncoder(dict):
    """Ids of marked words, as little-endian 32-bit bytes, filled batch by batch."""

    def __init__(self, path: str, most: int = 600_000):
        super().__init__()
        # The file's reader serves for the vocabulary only.
        vocabulary = SentencePieceProcessor(model_file=path)
        number = range(vocabulary.vocab_size())
        self.most = most
        self.pieces = [vocabulary.id_to_piece(i) for i in number]
        plain = [i for i in number if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))]
        self.ids = {self.pieces[i]: i for i in plain}
        self.by_id = [vocabulary.get_score(i) for i in number]
        self.scores = {self.pieces[i]: self.by_id[i] for i in plain}
        # Merges are scored by their rank, a whole number; the pieces of a unigram model by log probability.
        self.merges = all(score == int(score) for score in self.scores.values())
        self.unknown = min(self.scores.values(), default=0.0) - UNKNOWN_COST
        # Pieces read from their last sign: a node maps a sign to the next node, "" to the piece's id.
        self.endings: dict = {}
        for piece, i in self.ids.items():
            node = self.endings
            for sign in reversed(piece):
                node = node.setdefault(sign, {})
            node[""] = i
        self.bytes = [self.pieces.index(f"<0x{b:02X}>") for b in range(256)]
        self.follows: dict[int, bool] = {}
        self.texts = [b"" for _ in number]
        for i in plain:
            self.texts[i] = self.pieces[i].replace(MARK, " ").encode()
        for b, i in enumerate(self.bytes):
            self.texts[i] = bytes([b])

    def merge(self, signs: str) -> list[str]:
        """Join the neighbours that make the best-scored piece, the first of equals,
        until none is left."""
        parts = list(signs)
        while True:
            joined = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not joined:
                return parts
            i = min(joined)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def signs(self, i: int) -> str:
        """A piece's signs.  Numbers past the vocabulary are single signs outside it."""
        return self.pieces[i] if i < len(self.pieces) else chr(i - len(self.pieces)) if i < NOTHING else ""

    def may_follow(self, before: int, piece: int) -> bool:
        """Whether merging the signs of both gives both again."""
        first, second = self.signs(before), self.signs(piece)
        if len(self.follows) > 1_000_000:
            self.follows.clear()
        found = self.merge(first + second) == ([first, second] if first else [second])
        self.follows[before * PAIR + piece] = found
        return found

    def learn(self, words: set[str]) -> None:
        """Encode distinct marked words in sorted order."""
        last, endings, follows, scores, size = "", self.endings, self.follows, self.by_id, len(self.pieces)
        free, outside = not self.merges, -math.inf
        # By place in the word: the score of the best path there and its last piece.
        score, piece = [0.0], [NOTHING]
        for word in sorted(words):
            shared = len(commonprefix((last, word)))
            del score[shared + 1 :], piece[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                found, start, node = [], end, endings
                while start:
                    start -= 1
                    node = node.get(word[start])
                    if node is None:
                        break
                    if "" in node:
                        found.append(start)
                        found.append(node[""])
                sign = word[end - 1]
                best, last_piece = outside, size + ord(sign)
                if free and sign not in self.ids:
                    best = score[end - 1] + self.unknown
                while found:  # longest first, which wins a tie
                    i, start = found.pop(), found.pop()
                    reached = score[start] + scores[i]
                    if reached > best:
                        pair = piece[start] * PAIR + i
                        if free or (follows[pair] if pair in follows else self.may_follow(piece[start], i)):
                            best, last_piece = reached, i
                score.append(score[end - 1] + self.unknown if last_piece >= size else best)
                piece.append(last_piece)
            last = word
            ids: list[int] = []
            end = len(word)
            while end:
                i = piece[end]
                if i < size:
                    ids.append(i)
                    end -= len(self.pieces[i])
                else:
                    ids += [self.bytes[b] for b in reversed(word[end - 1].encode())]
                    end -= 1
            self[word] = array("i", reversed(ids)).tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of whole texts.  Null and empty texts have none."""
        if len(self) > self.most:
            for word in list(self)[self.most // 2 :]:  # common words come up early
                del self[word]
        split = [MARKED_WORD.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        self.learn({w for words in split for w in set(words) if w not in self})
        return [b"".join(map(self.__getitem__, words)) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the mark that encoding puts in front."""
        return b"".join(map(self.texts.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder a process, so that the next task finds the words known."""
    return PieceEncoder(path)


def encode_pieces(df: DataFrame, model: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, ids, n_pieces, round_trip`` for every row of ``df``.

    ``model`` is the path of a SentencePiece file that every executor can read.
    ``round_trip`` tells whether decoding the ids gives the text again; it is false
    only for texts that hold the white-space mark itself.  Null texts have no ids and
    decode to an empty text.  Repeated rows keep a row each; other columns are not read."""
    rows = df.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"))

    def run(batches):
        encoder = piece_encoder(model)
        for batch in slices(batches, 1000):
            texts = batch.column(1).to_pylist()
            ids = [np.frombuffer(x, dtype="<i4") for x in encoder.encode(texts)]
            lengths = [len(x) for x in ids]
            same = [encoder.decode(x) == (t or "") for x, t in zip(ids, texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(np.cumsum([0, *lengths]).astype(np.int32), np.concatenate(ids)),
                 pa.array(lengths, pa.int64()), pa.array(same)],
                names=["doc_id", "ids", "n_pieces", "round_trip"],
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_batches(rows, run, f"doc_id {kind}, ids array<int>, n_pieces bigint, round_trip boolean")


def decode_pieces(df: DataFrame, model: str, ids: str = "ids") -> DataFrame:
    """Replace the column ``ids`` by ``text``.  Null ids give an empty text."""
    at, names = df.columns.index(ids), [c if c != ids else "text" for c in df.columns]

    def run(batches):
        encoder = piece_encoder(model)
        for batch in batches:
            texts = [encoder.decode(np.array(x or [], dtype=np.int64)) for x in batch.column(at).to_pylist()]
            columns = [pa.array(texts, pa.string()) if i == at else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    fields = ", ".join(f"`{n}` {'string' if n == 'text' else f.dataType.simpleString()}" for n, f in zip(names, df.schema))
    return map_batches(df, run, fields)
