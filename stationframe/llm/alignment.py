"""Alignment of the tokens that two tokenizers make of the same text."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from stationframe.llm.storage import materialize
from stationframe.llm.tokens import CACHED_UNITS, TextEncoder, packed_ids, text_encoder

PIECE_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
# Bits for a token id within the number of a pair of ids.
ID_BITS = 20
# Texts, and characters in all, that are aligned at a time; a longer text is aligned alone. A text's
# number and a pair of ids fit in 64 bits.
BLOCK_TEXTS, BLOCK_CHARS = 1 << 20, 2_000_000
# Distinct pairs of ids whose counts are sent to every task. Beyond this they are joined by a shuffle.
SENT_PAIRS = 1_500_000
ALIGNED = (
    "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "pairs array<long>, times array<long>"
)


def read_piece_model(path: str | None = None) -> bytes:
    """Content of a SentencePiece file, by default ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)
    with open(path, "rb") as file:
        return file.read()


class PieceEncoder:
    """Encodes texts into SentencePiece ids, each distinct word once where words can't affect each other.

    No piece reaches across the start of a word or a newline, so the ids of a word and the space
    before it are those that it has in the whole text. They are kept in a bounded cache.
    """

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = self.model.id_to_piece(list(range(self.model.get_piece_size())))
        self.words_are_apart = not any(WORD_START in p.lstrip(WORD_START) or "\n" in p for p in pieces)
        self.start = self.model.piece_to_id(WORD_START)
        self.known: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        """Encode words after a space, and newlines with the word after them."""
        new = list(words)
        for word, ids in zip(new, self.model.encode(new, num_threads=1), strict=True):
            self.known[word] = packed_ids(ids[1:] if word[:1] == "\n" and ids[0] == self.start else ids)

    def encode_all(self, texts: Sequence[str | None]) -> list[bytes]:
        """Ids of a space and each text, as little-endian unsigned 32-bit integers; none for empty texts."""
        if len(self.known) > CACHED_UNITS:
            self.known = {}
        words: list[list[str] | None] = []
        new: set[str] = set()
        for text in texts:
            apart = self.words_are_apart and text and text[0] not in " \n" and text[-1] != " "
            if apart and "  " not in text and " \n" not in text:
                words.append(text.replace("\n", " \n").split(" "))
                new.update(words[-1])
            else:
                words.append(None)
        self._learn(new - self.known.keys())
        return [
            b"".join(map(self.known.__getitem__, own)) if own else packed_ids(self.model.encode(text or "", num_threads=1))
            for own, text in zip(words, texts, strict=True)
        ]


def piece_bytes(model: SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece of a SentencePiece model stands for."""
    found = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        found.append(bytes([int(piece[3:-1], 16)]) if model.is_byte(i) else piece.replace(WORD_START, " ").encode())
    return found


def vocabulary_bytes(encoder: TextEncoder) -> list[bytes]:
    """The bytes that each id of a byte-level vocabulary stands for; none for special tokens."""
    codes = {letter: byte for byte, letter in encoder.units.letters.items()}
    special = {t.content for t in encoder.tokenizer.get_added_tokens_decoder().values()}
    entries = sorted(encoder.tokenizer.get_vocab().items(), key=lambda entry: entry[1])
    found = [b""] * (entries[-1][1] + 1)
    for entry, i in entries:
        if entry not in special:
            found[i] = bytes(codes[letter] for letter in entry)
    return found


class Aligner:
    """Both tokenizers with the length, spelling and decimal form of their tokens."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        self.encoder = text_encoder(tokenizer_json)
        self.pieces = PieceEncoder(piece_model)
        spelled = [vocabulary_bytes(self.encoder), piece_bytes(self.pieces.model)]
        self.lengths = [np.array([len(w) for w in words]) for words in spelled]
        self.spelled = [np.frombuffer(b"".join(words), np.uint8) for words in spelled]
        self.begins = [np.cumsum(n) - n for n in self.lengths]
        # Every id with what may follow it: another id of its side, the other side, or a new group.
        self.decimals = [
            np.array([f"{i}{after}".encode() for after in ",|;" for i in range(len(words))], object) for words in spelled
        ]

    def _spells(self, side: int, ids: np.ndarray, whole: np.ndarray) -> bool:
        """True if the tokens are spelled like the bytes ``whole``."""
        lengths = self.lengths[side][ids]
        ends = np.cumsum(lengths)
        if ends[-1] != len(whole):
            return False
        at = np.repeat(self.begins[side][ids] - (ends - lengths), lengths) + np.arange(len(whole))
        return bool((self.spelled[side][at] == whole).all())

    def encode_all(self, texts: Sequence[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of a space and each text on both sides; none if either side spells another text."""
        none = np.zeros(0, np.uint32)
        found = []
        for text, pieces in zip(texts, self.pieces.encode_all(texts), strict=True):
            whole = np.frombuffer((" " + text).encode("utf-8", "surrogatepass") if text else b"", np.uint8)
            a = np.frombuffer(self.encoder.encode(" " + text) if text else b"", "<u4")
            b = np.frombuffer(pieces, "<u4")
            same = len(a) and len(b) and self._spells(0, a, whole) and self._spells(1, b, whole)
            found.append((a, b) if same else (none, none))
        return found


def token_groups(starts: tuple[np.ndarray, np.ndarray], ends: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """Group numbers, from 0, of the tokens of both sides, given the byte ranges of each.

    Every start finds the other side's token that covers it. The pairs found in both directions
    are all that overlap; in order, a pair with equal ends is the last of its group.
    """
    a, b = (pd.DataFrame({"at": s, name: np.arange(len(s))}) for s, name in zip(starts, "ab", strict=True))
    covering = [pd.merge_asof(left, right, on="at") for left, right in ((a, b), (b, a))]
    # A pair of tokens with equal starts is found twice.
    again = starts[0][covering[1]["a"].to_numpy()] == starts[1]
    ia = np.concatenate([covering[0]["a"].to_numpy(), covering[1]["a"].to_numpy()[~again]])
    ib = np.concatenate([covering[0]["b"].to_numpy(), covering[1]["b"].to_numpy()[~again]])
    order = np.argsort(ia + ib, kind="stable")
    ia, ib = ia[order], ib[order]
    closes = ends[0][ia] == ends[1][ib]
    group = np.cumsum(closes) - closes
    groups = [np.zeros(len(s), np.int64) for s in starts]
    groups[0][ia], groups[1][ib] = group, group
    return groups


def align_texts(aligner: Aligner, texts: list[str | None]) -> dict[str, list]:
    """Counts, spelled-out groups and linked pairs of ids of each text.

    All texts are aligned at once: bytes are counted from the first text on, so every text has
    its own range of places.
    """
    encoded = aligner.encode_all(texts)
    n_docs = len(texts)
    ids = [np.concatenate([e[side] for e in encoded]) for side in (0, 1)]
    counts = [np.array([len(e[side]) for e in encoded]) for side in (0, 1)]
    ends = tuple(np.cumsum(aligner.lengths[side][ids[side]]) for side in (0, 1))
    if not len(ids[0]):
        nothing = [[] for _ in texts]
        zeros = [0] * n_docs
        return {"n_a": zeros, "n_b": zeros, "n_groups": zeros, "n_links": zeros, "groups": [""] * n_docs, "pairs": nothing, "times": nothing}
    starts = tuple(np.concatenate([[0], e[:-1]]) for e in ends)
    group_a, group_b = token_groups(starts, ends)
    doc_a = np.repeat(np.arange(n_docs), counts[0])
    n_groups = int(group_a[-1]) + 1
    size_a, size_b = np.bincount(group_a, minlength=n_groups), np.bincount(group_b, minlength=n_groups)
    before_a, before_b = np.cumsum(size_a) - size_a, np.cumsum(size_b) - size_b
    doc_of_group = doc_a[before_a]

    # Every token of one side with every token of the other in its group.
    partners = size_b[group_a]
    left = np.repeat(np.arange(len(ids[0])), partners)
    right = before_b[group_a[left]] + np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners)
    linked = ids[0][left].astype(np.int64) << ID_BITS | ids[1][right]
    linked |= doc_a[left] << 2 * ID_BITS
    linked.sort()
    first = np.flatnonzero(np.concatenate([[True], linked[1:] != linked[:-1]]))
    times = np.diff(np.append(first, len(linked)))
    cuts = np.searchsorted(linked[first], np.arange(1, n_docs) << 2 * ID_BITS)
    pairs = linked[first] & (1 << 2 * ID_BITS) - 1

    # Ids in written order: the tokens of a group on one side, then those on the other.
    written = np.empty(len(ids[0]) + len(ids[1]), object)
    for side, group, before, size, other in (
        (0, group_a, before_a, size_a, before_b),
        (1, group_b, before_b, size_b, before_a + size_a),
    ):
        place = np.arange(len(group))
        last = place == (before + size - 1)[group]
        row = np.where(last, (1 + side) * len(aligner.lengths[side]), 0)
        written[place + other[group]] = aligner.decimals[side][row + ids[side]]
    ends_of_docs = np.cumsum(counts[0] + counts[1])
    spelled = [b"".join(written[e - n : e])[:-1] for e, n in zip(ends_of_docs, counts[0] + counts[1], strict=True)]
    return {
        "n_a": counts[0].tolist(),
        "n_b": counts[1].tolist(),
        "n_groups": np.bincount(doc_of_group, minlength=n_docs).tolist(),
        "n_links": np.bincount(doc_of_group, size_a * size_b, n_docs).astype(int).tolist(),
        "groups": [sha256(s).hexdigest() if s else "" for s in spelled],
        "pairs": np.split(pairs, cuts),
        "times": np.split(times, cuts),
    }


@lru_cache(maxsize=1)
def _aligner(tokenizer_json: str, piece_model: bytes) -> Aligner:
    """The aligner of this Python process."""
    return Aligner(tokenizer_json, piece_model)


def _blocks(texts: list[str | None]) -> Iterator[slice]:
    """Runs of at most ``BLOCK_TEXTS`` texts with about ``BLOCK_CHARS`` characters each."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= BLOCK_CHARS or i - start >= BLOCK_TEXTS - 1 or i == len(texts) - 1:
            yield slice(start, i + 1)
            start, size = i + 1, 0


def aligned_tokens(
    docs: DataFrame, tokenizer_json: str, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Align the tokens of a byte-level BPE (A) with those of a SentencePiece model (B).

    Bytes at which tokens of both sides end cut a text into groups; all A and B tokens of a
    group are linked. Returns a row per input row: ``doc_id``; ``n_a``, ``n_b``, ``n_groups``
    and ``n_links``; ``n_best``, the links whose pair of ids is linked in as many documents as
    any other pair of its A id; ``count_sum``, the sum over links of the number of documents that
    link their ids; and ``groups_sha256``, the checksum of the groups written as ``a,a|b;a|b,b``.

    NULL and empty texts, and texts that either model spells differently, have no tokens: zeros
    and an empty checksum. NULL and repeated ids count as documents of their own. Other
    columns are ignored, whatever their names. An empty table gives an empty result.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(tokenizer_json, piece_model)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for block in _blocks(texts):
                found = align_texts(aligner, texts[block])
                own = batch.slice(block.start, block.stop - block.start)
                lists = {}
                for name in ("pairs", "times"):
                    sizes = np.array([0, *map(len, found[name])], np.int32)
                    values = np.concatenate([*found[name], np.zeros(0, np.int64)]).astype(np.int64)
                    lists[name] = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes, dtype=np.int32)), pa.array(values))
                numbers = {k: pa.array(found[k], pa.int64()) for k in ("n_a", "n_b", "n_groups", "n_links")}
                yield pa.RecordBatch.from_pydict(
                    {"row": own.column("row"), "doc_id": own.column("doc_id"), **numbers, "groups": pa.array(found["groups"], pa.string()), **lists}
                )

    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")
    )
    aligned = materialize(texts.mapInArrow(align, ALIGNED), "aligned-tokens")
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    links = links.select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    counted = links.groupBy("pair").agg(F.count("*").alias("n"))
    own_best = F.max("n").over(Window.partitionBy(F.shiftright("pair", ID_BITS)))
    counts = materialize(counted.select("pair", "n", (F.col("n") == own_best).alias("best")), "pair-counts")
    if counts.count() <= SENT_PAIRS:
        counts = F.broadcast(counts)
    sums = (
        links.join(counts, "pair")
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
            F.sum(F.col("times") * F.col("n")).alias("count_sum"),
        )
    )
    nothing = F.lit(0).cast("long")
    return aligned.drop("pairs", "times").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", nothing).alias("n_best"),
        F.coalesce("count_sum", nothing).alias("count_sum"),
        F.col("groups").alias("groups_sha256"),
    )
