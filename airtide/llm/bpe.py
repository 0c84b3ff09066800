"""Byte-pair encoding and decoding with an existing vocabulary.

A short word is held as one row of an array: its parts, and beside them the rank of every adjacent pair. The lowest
rank is looked up, that boundary is deleted, and the ranks of the two pairs next to it are refreshed, until no pair
has a rank. All words of one length take these steps together. Only distinct words are encoded.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import unicodedata
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from airtide.llm.scratch import documents

VOCABULARY_FILE = "word_bpe_49k.json"
WORD_END = "</w>"
#: Words beyond this many bytes are merged with a heap, whose time doesn't grow with the square of their length.
SHORT = 200
#: Encoded words that a task remembers before it starts afresh.
REMEMBERED = 100_000
#: Texts whose new words are encoded together.
TOGETHER = 500
_NO_RANK = np.iinfo(np.int32).max
#: Code points that vocabularies of this kind, which follow Unicode 16, take for symbols; later tables have letters there.
LATER = (
    "558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF "
    "10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F "
    "12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 "
    "18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF "
    "1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E "
    "2CEA2-2CEAD 323B0-33479 3D000-3FC3F"
)
_later = "".join("-".join(f"\\U{int(x, 16):08X}" for x in part.split("-")) for part in LATER.split())
_WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[\p{{L}}--[{_later}]]+|[\p{{N}}--[{_later}]]"
                       rf"|[[^\p{{White_Space}}\p{{L}}\p{{N}}]||[{_later}]]+", regex.V1)
#: Capital letters that Python's own tables don't lower yet.
CAPITALS = {0x1C89: 0x1C8A, 0xA7CB: 0x264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB,
            0xA7DC: 0x19B, **{c: c + 0x20 for c in range(0x10D50, 0x10D66)}, **{c: c + 0x1B for c in range(0x16EA0, 0x16EB9)}}
_CAPITALS = re.compile(f"[{''.join(map(chr, CAPITALS))}]")
#: The same words by the faster standard module, whose classes agree on texts without the characters below.
_LATIN_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+")
_BEYOND_LATIN = re.compile("[\x1c-\x1f\x85\xb2\xb3\xb9\xbc-\xbe\u0250-\U0010ffff]")


class Vocabulary(NamedTuple):
    """Merge rules as sorted pair keys with rank and result; first parts by byte; token texts by id."""

    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray
    inner: np.ndarray
    final: np.ndarray
    tokens: list[str]
    special: dict[str, int]


def _byte_letters() -> list[str]:
    """The visible letter that stands for each byte: itself if printable, else the next one from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


def read_vocabulary(path: str) -> Vocabulary:
    """Reads a tokenizer file whose words end in a marked part."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    ids: dict[str, int] = content["model"]["vocab"]
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    tokens = [""] * (max([*ids.values(), *special.values()]) + 1)
    for text, i in [*ids.items(), *special.items()]:
        tokens[i] = text
    merges = [m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"]]
    keys = np.array([ids[a] * len(tokens) + ids[b] for a, b in merges], np.int64)
    order = np.argsort(keys)
    letters = _byte_letters()
    return Vocabulary(keys[order], order.astype(np.int32), np.array([ids[a + b] for a, b in merges], np.int64)[order],
                      np.array([ids[c] for c in letters]), np.array([ids[c + WORD_END] for c in letters]), tokens, special)


def _look_up(v: Vocabulary, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank of each pair of parts and the part it merges into."""
    key = left * len(v.tokens) + right
    at = np.minimum(np.searchsorted(v.pairs, key), len(v.pairs) - 1)
    return np.where(v.pairs[at] == key, v.ranks[at], _NO_RANK), v.results[at]


def _merge_together(v: Vocabulary, parts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Encodes words of one length, a row each. Returns (row numbers, parts) as the words are finished."""
    done, row = [], np.arange(len(parts))
    ranks, results = _look_up(v, parts[:, :-1], parts[:, 1:])
    while parts.shape[1] > 1:
        at = ranks.argmin(1)
        live = ranks[np.arange(len(row)), at] != _NO_RANK
        done.append((row[~live], parts[~live]))
        row, parts, ranks, results, at = row[live], parts[live], ranks[live], results[live], at[live]
        if not len(row):
            return done
        each = np.arange(len(row))
        parts[each, at] = results[each, at]
        width = np.arange(parts.shape[1] - 1)
        rest = width + (width > at[:, None])
        parts = np.take_along_axis(parts, rest, 1)
        ranks, results = (np.take_along_axis(x, rest[:, :-1] + (width[:-1] == at[:, None]), 1) for x in (ranks, results))
        for left in (at - 1, at):
            some = np.flatnonzero((left >= 0) & (left < parts.shape[1] - 1))
            l = left[some]
            ranks[some, l], results[some, l] = _look_up(v, parts[some, l], parts[some, l + 1])
    return [*done, (row, parts)]


def _merge_long(v: Vocabulary, parts: np.ndarray) -> np.ndarray:
    """Encodes one long word; pairs wait in a heap by rank and place."""
    n = len(parts)
    after, before, part = [*range(1, n), -1], [*range(-1, n - 1)], parts.tolist()
    ranks, results = (x.tolist() for x in _look_up(v, parts[:-1], parts[1:]))
    waiting = [(r, i, part[i], part[i + 1], new) for i, (r, new) in enumerate(zip(ranks, results)) if r != _NO_RANK]
    heapq.heapify(waiting)
    while waiting:
        _, i, left, right, new = heapq.heappop(waiting)
        j = after[i]
        if part[i] != left or j < 0 or part[j] != right:
            continue
        part[i], part[j], after[i] = new, -1, after[j]
        if after[i] >= 0:
            before[after[i]] = i
        for a in (before[i], i):
            if a >= 0 and after[a] >= 0:
                x, y = part[a], part[after[a]]
                rank, result = _look_up(v, np.array([x]), np.array([y]))
                if rank[0] != _NO_RANK:
                    heapq.heappush(waiting, (int(rank[0]), a, x, y, int(result[0])))
    return np.array([p for p in part if p >= 0])


def encode_words(v: Vocabulary, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Number of tokens of each word, and all token ids one after the other."""
    coded = [w.encode("utf-8", "replace") for w in words]
    size = np.fromiter(map(len, coded), np.int64, len(coded))
    finished: list[tuple[np.ndarray, np.ndarray]] = []
    for length in np.unique(size).tolist():
        group = np.flatnonzero(size == length)
        letters = np.frombuffer(b"".join([coded[i] for i in group.tolist()]), np.uint8).reshape(-1, length)
        parts = v.inner[letters]
        parts[:, -1] = v.final[letters[:, -1]]
        if length > SHORT:
            finished += [(group[i:i + 1], _merge_long(v, p)[None, :]) for i, p in enumerate(parts)]
        else:
            finished += [(group[rows], ids) for rows, ids in _merge_together(v, parts)]
    count = np.zeros(len(words), np.int64)
    for rows, ids in finished:
        count[rows] = ids.shape[1]
    start = np.cumsum(count) - count
    flat = np.zeros(count.sum(), np.int64)
    for rows, ids in finished:
        flat[start[rows, None] + np.arange(ids.shape[1])] = ids
    return count, flat


def split_words(v: Vocabulary, text: str) -> list[str]:
    """Normalized words of a text; special tokens stay whole."""
    pieces = regex.split("(" + "|".join(map(regex.escape, v.special)) + ")", text) if "<|" in text else [text]
    words: list[str] = []
    for piece in pieces:
        if piece in v.special:
            words.append(piece)
        else:
            # Each letter is lowered by itself: a sigma that ends a word stays a plain one.
            piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
            if _CAPITALS.search(piece):
                piece = piece.translate(CAPITALS)
            words += (_WORDS if _BEYOND_LATIN.search(piece) else _LATIN_WORDS).findall(piece)
    return words


class Encoder:
    """Encodes texts and remembers their words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        special = self.vocabulary.special
        self.number = {text: i for i, text in enumerate(special)}
        self.count, self.ids = np.ones(len(special), np.int64), np.array([*special.values()], "<u4")

    def encode_flat(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts one after the other, as little-endian 32-bit integers, and where each text ends."""
        if len(self.number) > REMEMBERED:
            self._forget()
        split = [split_words(self.vocabulary, t) for t in texts]
        words = [*chain.from_iterable(split)]
        new = [*(set(words) - self.number.keys())]
        count, ids = encode_words(self.vocabulary, new)
        self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
        self.count, self.ids = np.concatenate([self.count, count]), np.concatenate([self.ids, ids.astype("<u4")])

        number = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        count, start = self.count[number], (np.cumsum(self.count) - self.count)[number]
        end = np.cumsum(count)
        out = self.ids[np.repeat(start - end + count, count) + np.arange(count.sum())]
        return out, np.concatenate([[0], end])[np.cumsum([len(w) for w in split], dtype=np.int64)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        ids, ends = self.encode_flat(texts)
        return np.split(ids, ends[:-1])

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' texts, joined by spaces, as this kind of vocabulary defines it."""
        tokens = self.vocabulary.tokens
        return " ".join([tokens[i] for i in ids.tolist()])


def encode_digests(text: Column, vocabulary: Vocabulary) -> Column:
    """Struct of ``n_tokens`` and SHA-256 digests of the ids and of the text decoded from them; null counts as empty."""
    encoder: list[Encoder] = []

    @F.arrow_udf("struct<n_tokens long, ids_sha256 string, decoded_sha256 string>")
    def digests(texts: pa.Array) -> pa.Array:
        if not encoder:
            encoder.append(Encoder(vocabulary))
        out: list[tuple[int, str, str]] = []
        for at in range(0, len(texts), TOGETHER):
            for ids in encoder[0].encode([t or "" for t in texts.slice(at, TOGETHER).to_pylist()]):
                decoded = encoder[0].decode(ids).encode("utf-8")
                out.append((len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()))
        return pa.StructArray.from_arrays(
            [pa.array([o[k] for o in out], t) for k, t in enumerate((pa.int64(), pa.string(), pa.string()))],
            names=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)


def encode_ids(text: Column, vocabulary: Vocabulary) -> Column:
    """Token ids of a text as an array; null counts as empty."""
    encoder: list[Encoder] = []

    def some_ids(texts: pa.Array) -> pa.Array:
        ids, ends = encoder[0].encode_flat([t or "" for t in texts.to_pylist()])
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids.view(np.int32)))

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        if not encoder:
            encoder.append(Encoder(vocabulary))
        return pa.concat_arrays([some_ids(texts.slice(at, TOGETHER)) for at in range(0, max(len(texts), 1), TOGETHER)])

    return ids(text)


def decode_ids(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text of an array of token ids; null for a null array."""
    tokens = pa.array(vocabulary.tokens, pa.string())

    @F.arrow_udf(StringType())
    def texts(ids: pa.Array) -> pa.Array:
        words = pa.ListArray.from_arrays(pa.concat_arrays([pa.array([0], pa.int32()), pc.cumulative_sum(
            pc.fill_null(pc.list_value_length(ids), 0))]), tokens.take(ids.flatten()))
        return pc.if_else(ids.is_valid(), pc.binary_join(words, " "), None)

    return texts(ids)


def document_tokens(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Token count and digests of every document; the vocabulary lies in ``folder`` or in TOKENIZER_DIR."""
    vocabulary = read_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return documents(spark, root, "doc_id", "text").select(
        "doc_id", encode_digests(F.col("text"), vocabulary).alias("e")).select("doc_id", "e.*")
