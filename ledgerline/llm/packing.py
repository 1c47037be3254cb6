"""Packing documents into training sequences along a space-filling curve.

Each document is projected to a point of a few dimensions by adding a random
vector for each of its tokens. Points become places on a Hilbert curve, which
keeps near points near, and documents are laid end to end in that order. The
line is cut every ``length`` tokens, so only the last sequence can have room.
"""

from __future__ import annotations

import os
import re
from string import ascii_letters, digits, punctuation
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.sharing import opened, share
from ledgerline.llm.storage import stored
from ledgerline.llm.words import SLICE, mix, text_slices
from ledgerline.session import ship_python_code

DIMENSIONS = 4
BITS = 8
END_OF_DOCUMENT = 2
SEQUENCE_LENGTH = 4096
#: The curve is cut into ranges of about so many tokens, but into no more ranges than this.
RANGE_TOKENS, RANGES = 1 << 14, 1 << 14
#: Words whose tokens a Python process remembers from task to task, in about 25 bytes each; then it begins to learn words anew.
WORDS = 1 << 20
#: New words that are encoded together; the tokenizer needs some hundred bytes for each of their letters.
WORDS_AT_ONCE = 1 << 11
#: White space at which texts of any length can be cut without changing a token.
SPACE = re.compile(rb"[ \n]")


def hilbert_place(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places on the Hilbert curve of integer points (one row each), by Skilling's transpose method."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        for i in range(n):
            high = (x[i] & q) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        flip ^= np.where(x[n - 1] & q, q - 1, 0)
        q >>= 1
    x ^= flip
    out = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            out = out << 1 | (x[i] >> b & 1)
    return out


class WordTokens:
    """Token ids of texts as little-endian bytes, two for each id if they fit.

    The tokenizer ignores case, never joins characters across spaces, and parts
    letters, digits and marks from each other. So texts are cut there, each word
    is encoded once, found again by a 64-bit hash, and its ids are copied
    wherever it occurs. New words of letters are encoded as one text that is cut
    where a word ends.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # Two bytes belong together if their classes share a bit. Contractions, added tokens and all that is not ASCII
        # stay with what stands beside them.
        self.classes = np.full(256, 7, dtype=np.uint8)
        for bit, letters in ((0, " \n"), (1, ascii_letters), (2, punctuation), (4, digits)):
            self.classes[list(letters.encode())] = bit
        self.classes[[ord(c) for c in {"'", *"".join(added)} if c.isascii() and not c.isalpha() and c not in " \n"]] = 7
        # Case counts in added tokens, and where a letter and an accent behind it (from U+0300) may become one character.
        self.case_counts = [b"\xcc", *(token.lower().encode() for token in added)]
        self._forget()

    def _forget(self) -> None:
        # For each known word, by hash: where its ids begin in ``ids``, and how many it has.
        self.hashes, self.ids = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=self.kind)
        self.begins, self.counts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int32)

    def _encode(self, words: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype=self.kind) for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def encode_words(self, words: list[str]) -> list[np.ndarray]:
        """The ids of each word."""
        return [ids for first in range(0, len(words), WORDS_AT_ONCE) for ids in self._encode_some(words[first:first + WORDS_AT_ONCE])]

    def _encode_some(self, words: list[str]) -> list[np.ndarray]:
        # A letter whose small form is a letter and an accent is parted from it.
        plain = [word.lower().isalpha() for word in words]
        letters = [word for word, is_plain in zip(words, plain) if is_plain]
        ids = self._encode([" ".join(letters)])[0]
        stops = (np.flatnonzero(self.ends_word[ids]) + 1).tolist()
        cut = iter([ids[a:b] for a, b in zip([0, *stops], stops)] if len(stops) == len(letters) else self._encode(letters))
        others = iter(self._encode([word for word, is_plain in zip(words, plain) if not is_plain]))
        return [next(cut if is_plain else others) for is_plain in plain]

    def _learn(self, words: np.ndarray, spelt: list[str]) -> None:
        ids = self.encode_words(spelt)
        counts = np.array([len(i) for i in ids], dtype=np.int32)
        at = np.searchsorted(self.hashes, words)
        self.begins = np.insert(self.begins, at, len(self.ids) + np.cumsum(counts) - counts)
        self.counts, self.hashes = np.insert(self.counts, at, counts), np.insert(self.hashes, at, words)
        self.ids = np.concatenate([self.ids, *ids])

    def _encode_slice(self, texts: list[bytes]) -> list[bytes]:
        data = b"\n".join(texts) + b"\n"
        small = data.lower()
        letters = np.frombuffer(data if any(part in small for part in self.case_counts) else small, dtype=np.uint8)
        classes = self.classes[letters]
        inside = classes != 0
        begins = inside.copy()
        begins[1:] &= (classes[1:] & classes[:-1]) == 0
        starts, first = np.flatnonzero(begins), np.flatnonzero(begins[inside])
        if not len(starts):
            return [b""] * len(texts)
        letters = letters[inside]
        lengths = np.diff(first, append=len(letters))
        place = np.arange(len(letters)) - np.repeat(first, lengths)
        hashes = np.add.reduceat(mix(letters.astype(np.uint64) << np.uint64(32) | place.astype(np.uint64)), first)
        words, sample, same = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > WORDS:
            self._forget()
        at = np.searchsorted(self.hashes, words)
        new = np.append(self.hashes, np.uint64(0))[at] != words
        new[at == len(self.hashes)] = True
        self._learn(words[new], [data[a:a + n].decode("utf-8", "replace") for a, n in zip(starts[sample[new]].tolist(), lengths[sample[new]].tolist())])
        at = np.searchsorted(self.hashes, words)[same]
        counts = self.counts[at]
        ends = np.cumsum(counts, dtype=np.int64)
        line = self.ids[np.repeat(self.begins[at] - ends + counts, counts) + np.arange(ends[-1])].tobytes()
        stops = np.concatenate([[0], ends])[np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))] * self.kind.itemsize
        return [line[a:b] for a, b in zip([0, *stops.tolist()], stops.tolist())]

    def encode(self, texts, end: int) -> list[bytes]:
        """The ids of each text, with ``end`` behind them."""
        last = np.array([end], dtype=self.kind).tobytes()
        found = []
        for a, b in text_slices(texts):
            coded = [(t or "").encode("utf-8", "replace") for t in texts[a:b]]
            *short, long = coded
            found += self._encode_slice(short) if short else []
            found.append(b"".join(self._encode_slice([part])[0] for part in _parts(long)))
        return [ids + last for ids in found]


def _parts(text: bytes):
    """A long text cut at white space."""
    at = 0
    while len(text) - at > SLICE and (cut := SPACE.search(text, at + SLICE)):
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


def _points(texts: list[np.ndarray], random: np.ndarray) -> list[list[float]]:
    """Each text's point: the mean direction of its different tokens, by the logarithm of how often they occur."""
    text = np.repeat(np.arange(len(texts)), [len(ids) for ids in texts])
    tokens, n = np.unique(text << 16 | np.concatenate(texts) & 0xFFFF, return_counts=True)
    weights, vectors = np.log1p(n), random[tokens & 0xFFFF]
    light, points = weights.astype(np.float32), []
    ends = np.searchsorted(tokens >> 16, np.arange(len(texts)), "right").tolist()
    for a, b in zip([0, *ends], ends):
        points.append((light[a:b] @ vectors[a:b] / np.sqrt(np.square(weights[a:b]).sum())).tolist())
    return points


def _tokenize(shared, end: int):
    def run(batches):
        # One thread for each task: Spark runs as many tasks as there are cores.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        coder = opened(shared)
        random = np.random.default_rng(11).standard_normal((1 << 16, DIMENSIONS)).astype(np.float32)
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in text_slices(texts):
                ids = coder.encode(texts[a:b], end)
                points = _points([np.frombuffer(code, dtype=coder.kind) for code in ids], random)
                yield pd.DataFrame({"id": batch["id"].iloc[a:b].array, "tokens": ids, "point": points,
                                    "n": [len(c) // coder.kind.itemsize for c in ids]})

    return run


def _cut(length: int, width: int):
    def run(batches):
        for batch in batches:
            rows = []
            for doc, tokens, n, at in zip(batch["id"], batch["tokens"], batch["n"], batch["at"]):
                start = 0
                while start < n:
                    sequence, offset = divmod(at + start, length)
                    size = min(length - offset, n - start)
                    rows.append((doc, start, size, n, sequence, offset, tokens[start * width:(start + size) * width]))
                    start += size
            yield pd.DataFrame(rows, columns=["id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"])

    return run


def pack_documents(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
                   length: int = SEQUENCE_LENGTH, end: int = END_OF_DOCUMENT) -> DataFrame:
    """Pieces of documents laid gaplessly into sequences of ``length`` tokens.

    ``tokenizer_json`` is the text of a tokenizer definition. Every row of
    ``docs`` is laid out, repeated ones as often as they occur; null and empty
    texts are a lone ``end`` token. Returns the id, ``start`` (tokens of the
    document before the piece), ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` and ``tokens``: little-endian ids, of two bytes each for
    vocabularies of up to 65,536 and else of four.
    """
    ship_python_code()
    coder = WordTokens(tokenizer_json)
    shared, width = share(docs.sparkSession.sparkContext, coder), coder.kind.itemsize
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    coded = stored(rows.mapInPandas(
        _tokenize(shared, end), f"id {id_type}, tokens binary, point array<float>, n long"), "document-tokens")
    steps = np.linspace(0, 1, (1 << BITS) + 1)[1:-1].tolist()
    marks = coded.agg(*[F.percentile_approx(F.col("point")[d], steps, 2000).alias(f"d{d}") for d in range(DIMENSIONS)]).first()
    marks = [np.array(m or [0.0]) for m in marks]

    def places(points: pd.Series) -> np.ndarray:
        p = np.stack(points.to_list()) if len(points) else np.zeros((0, DIMENSIONS))
        return hilbert_place(np.stack([np.searchsorted(m, p[:, d]) for d, m in enumerate(marks)], axis=1))

    @F.pandas_udf("long")
    def place(points: pd.Series) -> pd.Series:
        return pd.Series(places(points))

    # Ranges end at quantiles. A place with very many documents has several of them, and its documents are dealt out.
    ranges = min(RANGES, (coded.agg(F.sum("n")).first()[0] or 0) // RANGE_TOKENS + 1)
    steps = np.linspace(0, 1, ranges + 1)[1:-1].tolist() or [1.0]
    ends = np.array(coded.select(place("point").alias("place")).agg(F.percentile_approx("place", steps, 4 * RANGES)).first()[0] or [0])

    # Place and range come from one function: each further one would keep a Python process more for every task.
    @F.pandas_udf("place long, stretch int")
    def lay(points: pd.Series, dealt: pd.Series) -> pd.DataFrame:
        at = places(points)
        first, last = np.searchsorted(ends, at, "left"), np.searchsorted(ends, at, "right")
        return pd.DataFrame({"place": at, "stretch": first + dealt.to_numpy() % (last - first + 1)})

    layout = coded.select("id", "n", "tokens", lay("point", F.pmod(F.xxhash64("id"), F.lit(1 << 30))).alias("laid")).select(
        "id", "n", "tokens", "laid.place", "laid.stretch")
    # No more rows than ranges, so one task can add them up.
    sizes = layout.groupBy("stretch").agg(F.sum("n").alias("size"))
    before = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("stretch", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("begin"))
    inside = Window.partitionBy("stretch").orderBy("place", "id", "n").rowsBetween(Window.unboundedPreceding, 0)
    # Every range has a size. An inner join would lay the documents out once more, to look for missing ranges.
    laid = (layout.join(F.broadcast(begins), "stretch", "left")
            .withColumn("at", F.col("begin") + F.sum("n").over(inside) - F.col("n")))
    return laid.select("id", "tokens", "n", "at").mapInPandas(
        _cut(length, width), f"id {id_type}, start long, length long, doc_tokens long, sequence_id long, offset long, "
        "tokens binary").withColumnRenamed("id", id_col)


def ids_checksum(pieces: DataFrame) -> Column:
    """CRC-32 of each piece's ids as little-endian unsigned 32-bit numbers."""
    ship_python_code()

    @F.pandas_udf("long")
    def checksum(tokens: pd.Series, length: pd.Series) -> pd.Series:
        return pd.Series([crc32(np.frombuffer(ids, dtype=f"<u{len(ids) // n}").astype("<u4")) for ids, n in zip(tokens, length)],
                         dtype="int64")

    return checksum(pieces["tokens"], pieces["length"])
