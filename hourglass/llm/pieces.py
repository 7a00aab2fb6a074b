"""Encoding and decoding with SentencePiece models on the tokenizers library.

The model file's protobuf is read, and its normaliser, metaspace marker,
vocabulary scores and byte fallback are rebuilt as a fast tokenizer.  Unigram
models keep their scores; for merge models the scores give the merge order.
Every distinct word is encoded by both libraries, so that a document reports
whether its ids are those of the original.
"""

from __future__ import annotations

import os
import re
import sys
import zlib

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from hourglass.llm.batches import raw_texts, with_results
from hourglass.llm.words import WordIds, kept, packed

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MARK = "▁"
UNIGRAM, MERGES = 1, 2  # the model types that can be rebuilt
BYTE = 6  # the type of byte pieces
# Words remembered, which bounds a task's memory, and encoded as one text, which costs less than one by one.
KNOWN_WORDS = 400_000
JOINED_WORDS = 32


def read_model(data: bytes):
    from sentencepiece import sentencepiece_model_pb2
    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(data)
    return model


def merge_order(pieces: dict[str, int], scores: dict[str, float]) -> list[tuple[str, str]]:
    """Pairs of pieces that join into a piece, best score first."""
    pairs = []
    for piece, rank in pieces.items():
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            if left in pieces and right in pieces:
                pairs.append((-scores[piece], pieces[left], pieces[right], left, right))
    return [(left, right) for *_, left, right in sorted(pairs)]


def build_tokenizer(data: bytes):
    """A tokenizer that gives the ids of the SentencePiece model in ``data``."""
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers

    model = read_model(data)
    kind, rules = model.trainer_spec.model_type, model.normalizer_spec
    if kind == UNIGRAM:
        core = models.Unigram([(p.piece, p.score) for p in model.pieces], unk_id=model.trainer_spec.unk_id,
                              byte_fallback=model.trainer_spec.byte_fallback)
    elif kind == MERGES:
        plain = {p.piece: i for i, p in enumerate(model.pieces) if p.type in (1, 4)}
        scores = {p.piece: p.score for p in model.pieces}
        core = models.BPE({p.piece: i for i, p in enumerate(model.pieces)}, merge_order(plain, scores),
                          unk_token=model.trainer_spec.unk_piece, fuse_unk=True,
                          byte_fallback=model.trainer_spec.byte_fallback)
    else:
        raise ValueError(f"model type {kind} is neither unigram nor merges")
    steps = []
    if rules.precompiled_charsmap:
        steps.append(normalizers.Precompiled(rules.precompiled_charsmap))
    if rules.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if rules.add_dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    steps.append(normalizers.Replace(" ", MARK))
    tokenizer = Tokenizer(core)
    tokenizer.normalizer = normalizers.Sequence(steps)
    tokenizer.decoder = decoders.Sequence([
        decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(),
        *([decoders.Strip(" ", 1, 0)] if rules.add_dummy_prefix else [])])
    return tokenizer


def splits_at_spaces(model) -> bool:
    """Whether no piece runs on past a space, so that words can be encoded alone."""
    return not model.normalizer_spec.remove_extra_whitespaces and model.normalizer_spec.add_dummy_prefix \
        and not model.normalizer_spec.precompiled_charsmap \
        and not any(MARK in p.piece.lstrip(MARK) for p in model.pieces)


# Words with the spaces before them; spaces at the end of a text stay with its last word.
_WORD = re.compile(rb" +[^ ]+(?: +\Z)?| +\Z")


def spaced_words(text: bytes) -> list[bytes]:
    """Words of a text with the spaces before them, but for the one that encoding adds."""
    if b"  " in text or text.startswith(b" ") or text.endswith(b" "):
        return [w[1:] for w in _WORD.findall(b" " + text)]
    return text.split(b" ") if text else []


class Encoder:
    """Ids by the rebuilt tokenizer, with the words for which it differs from SentencePiece or loses text."""

    def __init__(self, data: bytes):
        from sentencepiece import SentencePieceProcessor
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        model = read_model(data)
        self.tokenizer, self.original = build_tokenizer(data), SentencePieceProcessor(model_proto=data)
        self.by_word = splits_at_spaces(model)
        self.begins = np.array([p.piece.startswith(MARK) for p in model.pieces])
        self.differ: set[bytes] = set()
        self.changed: set[bytes] = set()
        self.known = WordIds(self.encode, KNOWN_WORDS)

    def both(self, texts: list[str]) -> tuple[list[list[int]], list[bool], list[bool]]:
        """Ids of the texts, whether SentencePiece gives the same, and whether decoding restores them."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        same = [own == theirs for own, theirs in zip(ids, self.original.encode(texts, num_threads=1))]
        back = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
        return ids, same, [text == t for text, t in zip(texts, back)]

    def encode(self, words: list[str]) -> list[bytes]:
        """Packed ids of every word; words are joined by spaces, and judged one by one where a joined text fails."""
        found: dict[str, bytes] = {}
        if self.by_word:
            plain = [w for w in words if " " not in w and MARK not in w]
            groups = [plain[at:at + JOINED_WORDS] for at in range(0, len(plain), JOINED_WORDS)]
            for group, ids, same, restored in zip(groups, *self.both([" ".join(g) for g in groups])):
                starts = np.flatnonzero(self.begins[ids]).tolist()
                if same and restored and len(starts) == len(group):
                    ids = packed(ids)
                    found.update(zip(group, [ids[4 * a:4 * b] for a, b in zip(starts, [*starts[1:], len(ids) // 4])]))
        alone = [w for w in words if w not in found]
        for word, ids, same, restored in zip(alone, *self.both(alone)):
            found[word] = packed(ids)
            if not same:
                self.differ.add(word.encode())
            if not restored:
                self.changed.add(word.encode())
        return [found[w] for w in words]

    def __call__(self, texts: list[bytes]) -> list:
        words = [spaced_words(t) if self.by_word else [t] if t else [] for t in texts]
        self.known.learn(words)
        for odd in (self.differ, self.changed):
            if len(odd) > KNOWN_WORDS:
                odd.intersection_update(self.known.known)
        ids = [self.known.pack(w) for w in words]
        return [ids, [len(i) // 4 for i in ids], [self.differ.isdisjoint(w) for w in words],
                [self.changed.isdisjoint(w) for w in words]]


def encode_texts(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``pieces``, the ids of each row's whole text as packed 32-bit integers.

    Adds ``n_pieces``, ``same_ids`` (whether SentencePiece gives the same ids)
    and ``round_trip`` (whether decoding restores the text).  A null or empty
    text has no ids.
    """
    with open(model_path, "rb") as f:
        data = f.read()

    def encode(batch: pa.RecordBatch) -> list:
        import tokenizers
        encoder = kept(tokenizers, ("pieces", zlib.crc32(data)), lambda: Encoder(data))
        return encoder(raw_texts(batch, text))

    return with_results(docs, "pieces binary, n_pieces long, same_ids boolean, round_trip boolean", encode)


def decode_texts(docs: DataFrame, model_path: str, pieces: str = "pieces") -> DataFrame:
    """``docs`` with ``decoded``, the text of the packed ids in ``pieces``; null for null."""
    with open(model_path, "rb") as f:
        data = f.read()
    state: dict = {}

    def decode(batch: pa.RecordBatch) -> list:
        if not state:
            state["tokenizer"] = build_tokenizer(data)
        values = batch.column(pieces).to_pylist()
        ids = [np.frombuffer(v or b"", "<u4").tolist() for v in values]
        out = state["tokenizer"].decode_batch(ids, skip_special_tokens=False)
        return [[None if v is None else t for v, t in zip(values, out)]]

    return with_results(docs, "decoded string", decode)
