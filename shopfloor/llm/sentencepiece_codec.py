"""SentencePiece encoding and decoding on the tokenizers library.

The model file is a protobuf message.  Its pieces, scores and settings are read
directly and built into a tokenizer with the same normaliser, white-space mark,
scores or merges, and byte fallback.  Batches are encoded on several threads.
"""

from __future__ import annotations

import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

MARK = "▁"
NORMAL, UNKNOWN, BYTE = 1, 2, 6
UNIGRAM, BPE = 1, 2
#: Code points that are encoded at a time.
BATCH_CHARS = 1 << 18
#: Bytes of words and tokens that a worker remembers before it starts anew, with what Python keeps for each.
REMEMBERED, _EACH = 48 << 20, 200
_WORDS = 1 << 14
_WORD = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protobuf message; fixed-width values stay bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = varint()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, varint()
            continue
        size = {1: 8, 5: 4}[kind] if kind != 2 else varint()
        yield tag >> 3, message[at : at + size]
        at += size


@lru_cache(maxsize=4)
def codec(model: bytes) -> Codec:
    return Codec(model)


class Codec:
    """Encodes texts, and remembers the tokens of words.

    Where no piece of the model reaches from one word into the next, each word
    that was not met before is encoded once.  Otherwise texts are encoded whole.
    """

    def __init__(self, model: bytes):
        self.whole = self.words = None
        built, rules = tokenizer(model), _rules(model)
        self.prefix = rules.get(3, 1)
        if not built.pre_tokenizer:
            self.whole = built
        else:
            self.words = built
            self.extra_spaces = rules.get(4, 1)
            self.charsmap = normalizers.Precompiled(rules[2]) if rules.get(2) else None
            self.words.normalizer = normalizers.Sequence([])
            self.words.pre_tokenizer = None
            #: The tokens' ids as 32-bit numbers, end to end.
            self.known: dict[str, bytes] = {}
            self.held = 0

    def encode(self, texts: list[str]) -> pa.Array:
        if not self.words:
            found = [e.ids for part in _batches(texts) for e in self.whole.encode_batch_fast(part, add_special_tokens=False)]
            return pa.array(found, pa.list_(pa.int32()), size=len(texts))
        return pa.concat_arrays([self._by_word(part) for part in _batches(texts)] or [pa.array([], pa.list_(pa.int32()))])

    def _marked(self, text: str) -> str:
        if self.charsmap:
            text = self.charsmap.normalize_str(text)
        if self.extra_spaces:
            text = re.sub(" {2,}", " ", text.strip(" "))
        return (MARK + text if self.prefix and text else text).replace(" ", MARK)

    def _by_word(self, texts: list[str]) -> pa.Array:
        split = [_WORD.findall(self._marked(t)) for t in texts]
        if self.held > REMEMBERED:
            self.known.clear()
            self.held = 0
        new = list({w for words in split for w in words if w not in self.known})
        for i in range(0, len(new), _WORDS):
            part = new[i : i + _WORDS]
            found = [array("i", e.ids).tobytes() for e in self.words.encode_batch_fast(part, add_special_tokens=False)]
            self.held += sum(map(len, part)) + sum(map(len, found)) + _EACH * len(part)
            self.known.update(zip(part, found))
        rows = [b"".join(map(self.known.__getitem__, words)) for words in split]
        ends = np.cumsum([0, *map(len, rows)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(rows), np.int32)))


@lru_cache(maxsize=4)
def _texts_of_tokens(model: bytes) -> pa.Array:
    """The bytes that each token stands for, by token id."""
    pieces = [dict(fields(value)) for number, value in fields(model) if number == 1]
    return pa.array(
        [bytes([int(p[1][3:5], 16)]) if p.get(3, NORMAL) == BYTE else p[1].replace(MARK.encode(), b" ") for p in pieces], pa.large_binary()
    )


def decode_rows(model: bytes, ids: pa.ListArray) -> pa.Array:
    """The text of each row of tokens; bytes that are not UTF-8 become replacement characters."""
    ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)])
    pieces = pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), _texts_of_tokens(model).take(ids.flatten()))
    found = pc.binary_join(pieces, pa.scalar(b"", pa.large_binary()))
    try:
        texts = found.cast(pa.large_string())
    except pa.ArrowInvalid:
        texts = pa.array([row.decode(errors="replace") for row in found.to_pylist()], pa.large_string())
    if _rules(model).get(3, 1):
        texts = pc.replace_substring_regex(texts, r"\A ", "")
    return texts.cast(pa.string())


@lru_cache(maxsize=4)
def _rules(model: bytes) -> dict:
    """Settings of the model's normaliser."""
    return dict(fields(b"".join(v for k, v in fields(model) if k == 3)))


def tokenizer(model: bytes) -> Tokenizer:
    """A tokenizer that encodes and decodes as the SentencePiece ``model`` does."""
    parts = list(fields(model))
    pieces = []
    for number, value in parts:
        if number == 1:
            piece = dict(fields(value))
            pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
    trainer = dict(fields(b"".join(v for k, v in parts if k == 2)))
    rules = _rules(model)
    ids = {p: i for i, (p, _, _) in enumerate(pieces)}
    unknown = next(i for i, (_, _, kind) in enumerate(pieces) if kind == UNKNOWN)
    by_bytes = any(kind == BYTE for _, _, kind in pieces)

    if trainer.get(3, UNIGRAM) == UNIGRAM:
        out = Tokenizer(models.Unigram([(p, s) for p, s, _ in pieces], unk_id=unknown, byte_fallback=by_bytes))
    elif trainer[3] == BPE:
        normal = {p for p, _, kind in pieces if kind == NORMAL}
        ranked = sorted((p for p, _, kind in pieces if kind == NORMAL and len(p) > 1), key=lambda p: (-pieces[ids[p]][1], ids[p]))
        merges = [(p[:i], p[i:]) for p in ranked for i in range(1, len(p)) if p[:i] in normal and p[i:] in normal]
        out = Tokenizer(models.BPE(ids, merges, unk_token=pieces[unknown][0], fuse_unk=True, byte_fallback=by_bytes, cache_capacity=0))
        # No merge crosses from a letter to a mark unless a piece holds the two, so words can be encoded, and remembered, one by one.
        if not any(MARK in p.lstrip(MARK) for p in normal):
            out.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}+"), "merged_with_next")
    else:
        raise ValueError("only unigram and BPE models can be read")

    steps = [normalizers.Precompiled(rules[2])] if rules.get(2) else []
    if rules.get(4, 1):
        steps += [normalizers.Replace(Regex(r"\A +| +\z"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    if rules.get(3, 1):
        steps.append(normalizers.Prepend(MARK))
    steps.append(normalizers.Replace(" ", MARK))
    out.normalizer = normalizers.Sequence(steps)
    strip = [decoders.Strip(" ", 1, 0)] if rules.get(3, 1) else []
    out.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *strip])
    return out


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _batches(texts: list[str]) -> Iterator[list[str]]:
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= BATCH_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def _with(docs: DataFrame, column: str, new: dict[str, T.DataType], make) -> DataFrame:
    """``docs`` with the columns ``new``, which ``make`` returns for about ``BATCH_CHARS`` bytes of ``column`` at a time."""
    docs = docs.drop(*(c for c in new if c != column))

    def find(batches):
        for batch in batches:
            size = batch.column(column).nbytes // max(len(batch), 1) + 1
            step = max(1, BATCH_CHARS // size)
            for i in range(0, len(batch), step):
                part = batch.slice(i, step)
                yield pa.RecordBatch.from_arrays([*part.columns, *make(part.column(column))], [*part.schema.names, *new])

    return docs.mapInArrow(find, T.StructType([*docs.schema.fields, *(T.StructField(c, t) for c, t in new.items())]))


_IDS = {"token_ids": T.ArrayType(T.IntegerType()), "n_tokens": T.LongType()}


def encode(docs: DataFrame, model: bytes, text_col: str = "text", decoded: bool = False) -> DataFrame:
    """``docs`` with ``token_ids`` (array) and ``n_tokens``.

    ``model`` is the content of the model file.  A null or empty text has no
    tokens.  With ``decoded``, a column of that name holds the text that the tokens
    give back.  Input columns with the names of new ones are replaced.
    """

    def make(texts: pa.Array) -> list[pa.Array]:
        ids = codec(model).encode(texts.fill_null("").to_pylist())
        return [ids, pc.list_value_length(ids).cast(pa.int64()), *([decode_rows(model, ids)] if decoded else [])]

    return _with(docs, text_col, _IDS | ({"decoded": T.StringType()} if decoded else {}), make)


def decode(docs: DataFrame, model: bytes, ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with ``decoded``, the text of the tokens; null or no tokens make an empty text."""
    return _with(docs, ids_col, {"decoded": T.StringType()}, lambda ids: [decode_rows(model, ids)])
