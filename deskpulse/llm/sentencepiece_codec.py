"""SentencePiece BPE encoding by a prefix table, and decoding.

The BPE encoding of each prefix of a text ends in exactly one token.  The
table holds that token per prefix.  An automaton reports the vocabulary
pieces that end at a position, and the right one is the piece that BPE leaves
whole next to the last token of the prefix before it.  Walking the table
backwards from the end gives the ids.  The work is linear in the text.

Token ids are returned packed, as little-endian unsigned 32-bit integers, the
form in which training loaders map token files.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"  # stands for the space inside pieces

#: Ways to cut a text into parts that BPE encodes independently, finest first.
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
PARTS = (
    rf"{SPACE}*[{LATIN}]+|{SPACE}*[^{SPACE}{LATIN}]+|{SPACE}+",
    rf"{SPACE}*[^{SPACE}]+|{SPACE}+",
    r"(?s).+",
)

#: Encoded parts that a worker remembers before it starts afresh.
REMEMBERED_PARTS = 600_000


class PieceEncoder:
    """Encodes texts with a SentencePiece BPE model that has byte fallback."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules, trained = proto.normalizer_spec, proto.trainer_spec
        if (
            trained.model_type != trained.BPE
            or not trained.byte_fallback
            or trained.treat_whitespace_as_suffix
            or rules.precompiled_charsmap
            or rules.remove_extra_whitespaces
            or not rules.escape_whitespaces
        ):
            raise ValueError("only BPE models with byte fallback and no text normalisation are supported")
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.start = SPACE if rules.add_dummy_prefix else ""
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == kinds.NORMAL}
        other = {p.type for p in proto.pieces} - {kinds.NORMAL, kinds.UNKNOWN, kinds.CONTROL, kinds.BYTE}
        if other:
            raise ValueError("user-defined and unused pieces are not supported")
        self.codes = {piece: i.to_bytes(4, "little") for piece, i in self.ids.items()}
        self.bytes = [i.to_bytes(4, "little") for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE]
        self.bos, self.eos = trained.bos_id.to_bytes(4, "little"), trained.eos_id.to_bytes(4, "little")
        self.parts = next(
            found for found in map(re.compile, PARTS) if all(map(found.fullmatch, self.ids))
        ).findall
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.whole: dict[tuple[str, str], bool] = {}
        self.packed: dict[str, bytes] = {}

    def _merge(self, text: str) -> list[str]:
        """Plain BPE: join the best-scored neighbours, leftmost first, while any join is a piece."""
        symbols = list(text)
        while True:
            best, at = None, -1
            for i in range(len(symbols) - 1):
                score = self.scores.get(symbols[i] + symbols[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return symbols
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]

    def _stay_whole(self, before: str, piece: str) -> bool:
        """Whether BPE leaves these two neighbours as they are."""
        if len(self.whole) >= REMEMBERED_PARTS:
            self.whole.clear()
        whole = self._merge(before + piece) == ([before, piece] if before else [piece])
        self.whole[before, piece] = whole
        return whole

    def split(self, part: str) -> list[str]:
        """The pieces of ``part``; a character without a piece stands alone."""
        last: list[str | None] = [None] * len(part)
        known = self.whole.get
        for end, piece in self.automaton.iter(part):
            if last[end] is None:
                start = end - len(piece)
                before = "" if start < 0 else last[start] or part[start]
                whole = known((before, piece))
                if whole or whole is None and self._stay_whole(before, piece):
                    last[end] = piece
        pieces, end = [], len(part) - 1
        while end >= 0:
            piece = last[end] or part[end]
            pieces.append(piece)
            end -= len(piece)
        pieces.reverse()
        return pieces

    def _pack(self, part: str) -> bytes:
        code = self.codes.get
        packed = b"".join(
            [code(piece) or b"".join([self.bytes[b] for b in piece.encode()]) for piece in self.split(part)]
        )
        if len(part) <= 64:
            if len(self.packed) >= REMEMBERED_PARTS:
                self.packed.clear()
            self.packed[part] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The packed ids of ``text`` between the begin and end ids."""
        get, pack = self.packed.get, self._pack
        parts = self.parts(self.start + text.replace(" ", SPACE)) if text else []
        return b"".join([self.bos, *[get(part) or pack(part) for part in parts], self.eos])


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


@lru_cache(maxsize=2)
def _decoder(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def encode_pieces(spark: SparkSession, text: Column, model_path: str) -> Column:
    """Packed token ids of a text column, with begin and end ids.

    NULL counts as an empty text.  The model file is read once, where the job
    is started, and sent to each executor.
    """
    model = spark.sparkContext.broadcast(_read(model_path))

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = _encoder(model.value)
        return pa.array([encoder.encode(t or "") for t in texts.to_pylist()], pa.binary())

    return encode(text)


def decode_pieces(spark: SparkSession, ids: Column, model_path: str) -> Column:
    """The text that a column of packed token ids stands for; NULL stays NULL."""
    model = spark.sparkContext.broadcast(_read(model_path))

    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        decoder = _decoder(model.value)
        return pa.array(
            [None if p is None else decoder.decode(np.frombuffer(p, "<u4").tolist()) for p in packed.to_pylist()],
            pa.string(),
        )

    return decode(ids)


def token_count(ids: Column) -> Column:
    """Number of ids in a packed column."""
    return (F.octet_length(ids) / 4).cast("long")


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()
