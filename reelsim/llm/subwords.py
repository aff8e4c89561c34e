"""SentencePiece encoding and decoding with a weighted finite-state transducer.

The transducer is compiled from a model file: its normaliser's rewriting rules, its pieces,
and an arc to the UTF-8 bytes of every character without a piece. Composed with a text it
gives a lattice of pieces, and the ids lie on the path of least total weight (the shortest
path in the tropical semiring).

In a unigram model a piece weighs its negative score. In a BPE model the weight depends on
the piece before: nothing if merging the characters of both by BPE gives these two pieces
again, infinitely much otherwise. Each prefix of a text then has one path of weight zero, so
both kinds of model need one state per position. BPE arcs are weighed when first met. No
piece crosses from a word into the next space, so words are solved one by one and remembered.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
REMEMBERED_WORDS, REMEMBERED_LENGTH, REMEMBERED_ARCS = 120_000, 40, 200_000
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class Words(dict):
    """Solved words; what the table before this one has is taken over when it is met again."""

    def __init__(self, solve: Callable[[str], bytes], before: dict[str, bytes]):
        super().__init__()
        self.solve, self.before = solve, dict(before)

    def __missing__(self, word: str) -> bytes:
        ids = self.before.get(word) or self.solve(word)
        if len(word) <= REMEMBERED_LENGTH:  # text without spaces is one long word
            self[word] = ids
        return ids


def rewriting_rules(compiled: bytes) -> dict[str, str]:
    """What a model's normaliser replaces, and by what.

    The model stores the length of a double-array trie, the trie over the UTF-8 bytes of what
    is replaced, and the replacements, each ended by a zero byte. The trie is read level by level.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units, texts = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64), compiled[4 + size:]
    child = lambda places: places ^ (units[places] >> 10 << ((units[places] & 512) >> 6))
    labels, rules = np.arange(1, 256), {}
    places, keys = child(np.zeros(1, np.int64)), [b""]
    while len(places):
        targets = places[:, None] ^ labels
        inside = targets < len(units)
        rows, columns = np.nonzero(inside & (units[np.where(inside, targets, 0)] & 0x800000FF == labels))
        found = targets[rows, columns]
        keys = [keys[row] + bytes([column + 1]) for row, column in zip(rows.tolist(), columns.tolist())]
        places = child(found)
        for i in np.nonzero(units[found] >> 8 & 1)[0]:
            at = int(units[places[i]] & 0x7FFFFFFF)
            rules[keys[i].decode()] = texts[at:texts.index(0, at)].decode()
    return rules


class Arcs(dict):
    """Weights of arcs by the piece written before and the piece that the arc writes, worked out when first met."""

    def __init__(self, weigh: Callable[[int, int], float]):
        super().__init__()
        self.weigh = weigh

    def __missing__(self, pair: tuple[int, int]) -> float:
        weight = self[pair] = self.weigh(*pair)
        return weight


class Transducer:
    """Encoder and decoder of one BPE or unigram model with byte fallback.

    Models of other types, without byte fallback, or with pieces that the user defined or
    banned are refused. Weights are summed in double precision.
    """

    def __init__(self, model_path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model.serialized_model_proto())
        kinds, spec = sentencepiece_model_pb2.ModelProto.SentencePiece, proto.trainer_spec
        if (spec.model_type not in (spec.BPE, spec.UNIGRAM) or not spec.byte_fallback or spec.treat_whitespace_as_suffix
                or not proto.normalizer_spec.escape_whitespaces or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in proto.pieces)):
            raise ValueError(f"{model_path}: only BPE and unigram models with byte fallback and plain pieces are supported")
        self.merges = spec.model_type == spec.BPE
        self.prefix, self.squeeze = proto.normalizer_spec.add_dummy_prefix, proto.normalizer_spec.remove_extra_whitespaces
        self.rules = rewriting_rules(proto.normalizer_spec.precompiled_charsmap)
        self.rule_starts = {source[:n] for source in self.rules for n in range(1, len(source) + 1)}
        self.replaced = re.compile("[" + "".join(map(re.escape, sorted({source[0] for source in self.rules}))) + "]") if self.rules else None
        self.piece = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        self.score = {piece: proto.pieces[i].score for piece, i in self.piece.items()}
        self.unknown = 10 - min(self.score.values())  # a character without a piece weighs 10 more than the worst piece
        self.byte = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        self.name = {i: piece for piece, i in self.piece.items()}
        self.pairs = {piece[n:n + 2] for piece in self.piece for n in range(len(piece) - 1)}
        self.longest: dict[str, int] = {}  # of the pieces with the same last three characters
        for piece in self.piece:
            self.longest[piece[-3:]] = max(len(piece), self.longest.get(piece[-3:], 0))
        self.output = [b""] * len(proto.pieces)
        for piece, i in self.piece.items():
            self.output[i] = piece.replace(SPACE, " ").encode()
        for value, i in self.byte.items():
            self.output[i] = bytes([value])
        self.arcs = Arcs(self._weight)
        self.words = Words(self.word, {})

    def normalise(self, text: str) -> str:
        """The text that the pieces are matched with: the longest rule at each place applied, spaces written as U+2581."""
        if self.rules:
            parts, at = [], 0
            while found := self.replaced.search(text, at):
                start, end, stop = found.start(), found.start() + 1, 0
                while end <= len(text) and text[start:end] in self.rule_starts:
                    if text[start:end] in self.rules:
                        stop = end
                    end += 1
                parts += [text[at:start], self.rules[text[start:stop]] if stop else text[start]]
                at = stop or start + 1
            text = "".join(parts) + text[at:]
        if self.squeeze:
            text = re.sub(" +", " ", text).strip(" ")
        return (SPACE if self.prefix and text else "") + text.replace(" ", SPACE)

    def _kept_apart(self, before: int, after: int) -> bool:
        """Whether BPE leaves the boundary between two pieces: it merges the best-scored, then leftmost neighbours."""
        left, parts = self.name[before], [*self.name[before], *self.name[after]]
        while len(parts) > 2:
            ranked = [(-self.score[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score]
            if not ranked:
                return False
            at = min(ranked)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts[0] == left and left + parts[1] not in self.score

    def _weight(self, before: int, after: int) -> float:
        """What writing ``after`` weighs when ``before`` was written last; -1 stands for a character's bytes."""
        if not self.merges:
            return self.unknown if after < 0 else -self.score[self.name[after]]
        return 0.0 if before < 0 or after < 0 or self._kept_apart(before, after) else inf

    def word(self, word: str) -> bytes:
        """Ids of one word, as little-endian 32-bit numbers: the shortest path through its lattice.

        Of equally short paths, that with the longer last piece is taken. No BPE path is
        shorter than zero, so the first of that weight ends the search at its position. Where
        no piece holds two neighbouring characters, all paths meet, and the parts are solved apart.
        """
        cuts = [n for n in range(1, len(word)) if word[n - 1:n + 1] not in self.pairs]
        if cuts:
            return b"".join([self.words[word[a:b]] for a, b in zip([0, *cuts], [*cuts, len(word)])])
        piece, arcs, longest, merges = self.piece, self.arcs, self.longest, self.merges
        total, last, start = [0.0], [-1], [0]
        for end in range(1, len(word) + 1):
            best, best_piece, best_start = inf, -1, end - 1
            size = longest.get(word[end - 3:end], 2) if end > 3 else end
            for at in range(max(0, end - size), end):
                after = piece.get(word[at:end])
                if after is None:
                    if at < end - 1:
                        continue
                    after = -1
                length = total[at] + arcs[last[at], after]
                if length < best:
                    best, best_piece, best_start = length, after, at
                    if merges:
                        break
            total.append(best)
            last.append(best_piece)
            start.append(best_start)
        ids, end = [], len(word)
        while end:
            ids += [last[end]] if last[end] >= 0 else [self.byte[b] for b in reversed(word[end - 1].encode())]
            end = start[end]
        return array("i", reversed(ids)).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text."""
        if not text:
            return b""
        if len(self.words) > REMEMBERED_WORDS:
            self.words = Words(self.word, self.words)
        if len(self.arcs) > REMEMBERED_ARCS:
            self.arcs.clear()
        return b"".join(map(self.words.__getitem__, _WORD.findall(self.normalise(text))))

    def decode(self, ids: Iterable[int]) -> str:
        """The normalised text of some ids, without the space put before it."""
        text = b"".join(map(self.output.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(" ") if self.prefix else text


@lru_cache(maxsize=1)
def transducer(model_path: str) -> Transducer:
    """The Python worker's transducer, with the arcs and words of earlier tasks."""
    return Transducer(model_path)


def encode_texts(documents: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, ids) of every row: the piece ids of the whole text.

    Null and empty texts have no ids; repeated and null ids are kept. A space sign
    (U+2581) in a text is read as a space. Other columns of ``documents`` are not read.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = transducer(model_path).encode
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = [np.frombuffer(encode(text.as_py() or ""), "<i4") for text in part.column(1)]
                ends = np.cumsum([0, *map(len, ids)])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))], ["id", "ids"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>").withColumnRenamed("id", id_column)


def decode_ids(encoded: DataFrame, model_path: str, ids_column: str = "ids", text_column: str = "text") -> DataFrame:
    """Add the text of ``ids_column`` to every row (in place of a column of that name); null ids give an empty text."""
    names = [c for c in encoded.columns if c != text_column]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = transducer(model_path).decode
        for batch in batches:
            texts = [decode(ids.values.to_numpy(zero_copy_only=False).tolist() if ids.is_valid else []) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    rows = encoded.select(F.struct(*names).alias("row"), F.col(ids_column).alias("ids"))
    return (rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, text string")
            .select("row.*", F.col("text").alias(text_column)))
