"""SentencePiece vocabularies run by the tokenizers library.

The model file is read as the protocol buffer it is, and its normaliser, white-space marker,
scores and byte fallback are rebuilt. Both kinds of models work: unigram scores are used as they
are; for pair-merging models the merges follow from the scores.
"""

from __future__ import annotations

import functools
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from salescast import workspace

MARK = "▁"
NORMAL, UNKNOWN, CONTROL, USER, UNUSED, BYTE = range(1, 7)
_CACHED = 300_000


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        out = shift = 0
        while True:
            byte = data[at]
            at += 1
            out |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return out

    while at < len(data):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
        else:
            size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
            yield key >> 3, data[at : at + size]
            at += size


@dataclass
class PieceModel:
    """What a SentencePiece model file says. The field numbers are those of its format."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    merging: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    squeeze_spaces: bool = True

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        out = cls()
        for number, value in _fields(data):
            if number == 1:
                piece = dict(_fields(value))
                out.pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
            elif number == 2:
                kind = dict(_fields(value)).get(3, 1)
                if kind not in (1, 2):
                    raise ValueError("only unigram and pair-merging models are supported")
                out.merging = kind == 2
            elif number == 3:
                spec = dict(_fields(value))
                out.charsmap = spec.get(2, b"")
                out.dummy_prefix, out.squeeze_spaces = bool(spec.get(3, 1)), bool(spec.get(4, 1))
        return out

    def tokenizer(self) -> Tokenizer:
        """The same vocabulary for the tokenizers library."""
        ids = {p: i for i, (p, _, _) in enumerate(self.pieces)}
        unknown = next(i for i, (_, _, t) in enumerate(self.pieces) if t == UNKNOWN)
        fallback = any(t == BYTE for _, _, t in self.pieces)
        if self.merging:
            merges = []
            for piece, score, kind in self.pieces:
                if kind in (NORMAL, USER):
                    cuts = [(piece[:i], piece[i:]) for i in range(1, len(piece))]
                    merges += [(-score, ids[a], ids[b], (a, b)) for a, b in cuts if a in ids and b in ids]
            model = models.BPE(ids, [pair for *_, pair in sorted(merges)], unk_token=self.pieces[unknown][0], fuse_unk=True, byte_fallback=fallback)
        else:
            model = models.Unigram([(p, s) for p, s, _ in self.pieces], unk_id=unknown, byte_fallback=fallback)
        out = Tokenizer(model)
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.squeeze_spaces:
            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
        if self.dummy_prefix:
            steps.append(normalizers.Prepend(MARK))
        out.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
        if self.splits_at_spaces:
            out.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}+[^{MARK}]*"), "isolated")
        strip = [decoders.Strip(" ", 1, 0)] if self.dummy_prefix else []
        out.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *strip])
        return out

    @functools.cached_property
    def splits_at_spaces(self) -> bool:
        """No piece holds a white-space marker after another character."""
        return not any(re.search(f"[^{MARK}]{MARK}", p) for p, _, _ in self.pieces)


class PieceCodec:
    """Encodes and decodes texts; ids of recurring words are kept between batches."""

    def __init__(self, data: bytes):
        self.model = PieceModel.parse(data)
        self.tokenizer = self.model.tokenizer()
        m = self.model
        self.by_word = m.splits_at_spaces and m.dummy_prefix and not m.squeeze_spaces and not m.charsmap
        self.cache: dict[str, tuple[bytes, bool]] = {}

    def _parts(self, text: str) -> list[str]:
        """Parts that can be encoded on their own, each without the one space or prefix before it."""
        if not text or not self.by_word:
            return [text]
        if "  " not in text and MARK not in text and text[0] != " " and text[-1] != " ":
            return text.split(" ")
        parts = [p[1:] for p in re.findall(f"[ {MARK}]+[^ {MARK}]*", " " + text)]
        if not parts[-1]:  # one space at the end is a piece, but no part of its own
            parts[-2:] = [parts[-2] + " "]
        return parts

    def encode(self, texts: list[str]) -> list[tuple[bytes, bool]]:
        """For each text its ids as 32-bit integers, and whether they decode to the text again."""
        split = [self._parts(t) for t in texts]
        if len(self.cache) > _CACHED:
            self.cache.clear()
        new = list(set().union(*split).difference(self.cache))
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        back = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
        self.cache.update((p, (np.array(i, np.int32).tobytes(), p == b)) for p, i, b in zip(new, ids, back, strict=True))
        out = []
        for parts in split:
            found = [self.cache[p] for p in parts]
            out.append((b"".join([f[0] for f in found]), all([f[1] for f in found])))
        return out

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.tokenizer.decode_batch(ids, skip_special_tokens=False)


@functools.cache
def _codec(data: bytes) -> PieceCodec:
    return PieceCodec(data)


def _shared_model(docs: DataFrame, model_file: str):
    workspace.ship_package(docs.sparkSession)
    with open(model_file, "rb") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Piece ids of every whole text: ``doc_id``, ``n_tokens``, ``ids`` and ``round_trip``.

    ``round_trip`` tells whether decoding the ids gives the text again. Begin and end markers
    are not added. Missing and empty texts have no ids.
    """
    model = _shared_model(docs, model_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for part in (b.slice(at, 256) for b in batches for at in range(0, b.num_rows, 256)):
            ids, same = zip(*codec.encode(part.column("text").to_pylist()), strict=True)
            sizes = np.array([len(i) // 4 for i in ids])
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            yield pa.record_batch({"doc_id": part.column("doc_id"), "n_tokens": pa.array(sizes, pa.int64()), "ids": lists, "round_trip": pa.array(same)})

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(encode, "doc_id long, n_tokens long, ids array<int>, round_trip boolean")


def with_decoded_text(encoded: DataFrame, model_file: str, ids: str = "ids", name: str = "text") -> DataFrame:
    """Add the text that each list of piece ids stands for; a missing list stays missing."""
    model = _shared_model(encoded, model_file)

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for lists in batches:
            yield pd.Series(_codec(model.value).decode([list(i) if i is not None else [] for i in lists]), dtype=object)

    return encoded.withColumn(name, F.when(F.col(ids).isNotNull(), F.pandas_udf(decode, "string")(F.col(ids))))
