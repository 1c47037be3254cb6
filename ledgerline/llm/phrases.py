"""Finding phrases whose words go together, by dynamic itemset counting.

The texts are dealt into shards, which are read in turn, round and round. Words
are counted from the first shard on. As soon as both the first and the last
words of a longer phrase have been seen often enough, that phrase is counted
too, from the next shard on, until it has been seen often enough itself or has
met each shard once. So lengths are counted side by side, and phrases with a
rare part never are. Up to here, phrases are told apart by a 32-bit hash, which
can only make a count too high. A last reading counts those that remain exactly.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.sharing import opened, share
from ledgerline.llm.storage import stored
from ledgerline.llm.words import mix
from ledgerline.session import ship_python_code

SHARDS = 2
#: Places of the table that tells when phrases were seen often enough; its size in bytes.
TABLE = 1 << 24
#: Bytes of one language that are counted together.
SLICE = 1 << 21
NOT_YET = 255

BLANKS, BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = ~np.isin(np.arange(256), np.frombuffer(BLANKS + BREAKS, dtype=np.uint8))
_IS_BREAK = np.isin(np.arange(256), np.frombuffer(BREAKS, dtype=np.uint8))

COUNTED = pa.schema([("counter", pa.int32()), ("n", pa.int64()), ("start", pa.int32())])
FOUND = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int32()), ("n", pa.int64())])


def _words(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words in order, and for each whether the next one stands in the same piece of text."""
    data = _LOWER[np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)]
    inside = _IS_WORD[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[0::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside]))
    piece = np.cumsum(_IS_BREAK[data], dtype=np.int32)[starts]
    return words.dictionary_encode(), np.append(piece[1:] == piece[:-1], False)[:len(starts)]


def _phrases(lang: str, texts: list[bytes], since: np.ndarray, step: int, longest: int, spell: bool = False):
    """The phrases of each length whose parts are frequent by ``step``.

    ``since`` tells for each place of the table at which step a phrase there was
    seen often enough. Yields how often each phrase occurs, its hash, its place
    in the table, the step from which it is counted and, if asked for, its text.
    """
    words, joined = _words(texts)
    codes, spelt = words.indices.to_numpy().astype(np.int64), words.dictionary
    seed = zlib.crc32(lang.encode())
    own = np.array([zlib.crc32(w.encode(), seed) for w in spelt.to_pylist()], dtype=np.uint64)
    # Where phrases stand and which they are; then each phrase's text, hash and first step.
    at, which, phrases, hashes, start = np.arange(len(codes)), codes, spelt, mix(own), np.zeros(len(spelt), dtype=np.int64)
    for length in range(1, longest + 1):
        counters = (hashes >> np.uint64(32)).astype(np.uint32)
        places = counters & np.uint32(len(since) - 1)
        yield np.bincount(which, minlength=len(start)), counters, places, start, phrases
        if length == longest or not len(which):
            return
        # A longer phrase is two that overlap in all but one word, both frequent by now.
        usable = np.maximum(since[places].astype(np.int64) + 1, start)
        ready = np.flatnonzero(usable[which] <= step)
        at, which = at[ready], which[ready]
        pairs = np.flatnonzero((np.diff(at) == 1) & joined[at[:-1]])
        keys, first, again = np.unique(which[pairs] * len(spelt) + codes[at[pairs] + length], return_index=True, return_inverse=True)
        head, tail = keys // len(spelt), keys % len(spelt)
        start = np.maximum(usable[which[pairs]], usable[which[pairs + 1]])[first]
        hashes = mix(hashes[head] * np.uint64(31) + own[tail])
        if spell:
            phrases = pc.binary_join_element_wise(phrases.take(pa.array(head)), spelt.take(pa.array(tail)), pa.scalar(" ", pa.large_string()))
        at, which = at[pairs], again


def count_step(lang: str, texts: list[bytes], since: np.ndarray, step: int, longest: int, shards: int):
    """Counts, by hash, of the phrases that take part in ``step`` and are not yet known to be frequent."""
    for counts, counters, places, start, _ in _phrases(lang, texts, since, step, longest):
        active = (start <= step) & (step < start + shards) & (since[places] == NOT_YET)
        yield pa.record_batch([counters[active].view(np.int32), counts[active], start[active]], schema=COUNTED)


def count_frequent(lang: str, texts: list[bytes], since: np.ndarray, longest: int):
    """Counts of the phrases that may be frequent, and of all words as the phrase of length 0."""
    for length, (counts, _, places, _, phrases) in enumerate(_phrases(lang, texts, since, NOT_YET - 1, longest, True), 1):
        if length == 1:
            yield pa.record_batch([[lang], [""], [0], [counts.sum()]], schema=FOUND)
        kept = np.flatnonzero(since[places] != NOT_YET)
        yield pa.record_batch([pa.repeat(lang, len(kept)), phrases.take(pa.array(kept)).cast(pa.string()), np.full(len(kept), length),
                               counts[kept]], schema=FOUND)


def _parts(text: bytes):
    """A long text cut where a piece ends."""
    at = 0
    while len(text) - at > SLICE:
        cut = next((i for i in range(at + SLICE, len(text)) if text[i] in BREAKS), len(text))
        yield text[at:cut]
        at = cut
    yield text[at:]


def _by_language(count, since, *options):
    """Runs ``count`` on the texts of one language at a time, about ``SLICE`` bytes together."""
    def run(batches):
        waiting, size = defaultdict(list), defaultdict(int)
        for batch in (rows.slice(first, 256) for rows in batches for first in range(0, rows.num_rows, 256)):
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                for part in _parts(text):
                    waiting[lang].append(part)
                    size[lang] += len(part) + 1
                    if size[lang] >= SLICE:
                        yield from count(lang, waiting.pop(lang), opened(since), *options)
                        del size[lang]
            while sum(size.values()) >= 2 * SLICE:
                lang = max(size, key=size.get)
                yield from count(lang, waiting.pop(lang), opened(since), *options)
                del size[lang]
        for lang, texts in waiting.items():
            yield from count(lang, texts, opened(since), *options)

    return run


def places_of(counters: DataFrame) -> np.ndarray:
    """The places of the table that some ``counter`` has; they arrive as one bit for each place, however many there are."""
    # Spark's bitmaps hold numbers from 1 on.
    number = F.col("counter").bitwiseAND(TABLE - 1).cast("long") + 1
    blocks = counters.groupBy(F.bitmap_bucket_number(number).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits")).collect()
    found = [np.zeros(0, dtype=np.int64)]
    for block, bits in blocks:
        at = np.flatnonzero(np.unpackbits(np.frombuffer(bits, dtype=np.uint8), bitorder="little"))
        found.append(at + (block - 1) * 8 * len(bits))
    return np.concatenate(found)


def frequent_phrases(docs: DataFrame, least: int, longest: int, text_col: str = "text", lang_col: str = "lang",
                     shards: int = SHARDS) -> DataFrame:
    """Every phrase of up to ``longest`` words that a language's texts hold at least ``least`` times.

    Returns ``lang`` (``und`` for null), ``phrase`` in lower case, ``words`` (its
    length) and ``n``. A row of length 0 for each language gives the number of
    all its words.
    """
    ship_python_code()
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.coalesce(docs[lang_col], F.lit("und")).alias("lang"), docs[text_col].alias("text")).where("text IS NOT NULL")
    since = np.full(TABLE, NOT_YET, dtype=np.uint8)
    waiting, step, last = None, 0, shards - 1
    while step <= last:
        shard = texts.where(F.pmod(F.xxhash64("text"), F.lit(shards)) == step % shards)
        shared = share(context, since)
        counts = shard.mapInArrow(_by_language(count_step, shared, step, longest, shards), "counter int, n long, start int")
        sums = (counts.unionByName(waiting) if waiting else counts).groupBy("counter").agg(F.sum("n").alias("n"), F.max("start").alias("start"))
        frequent, unfinished = F.col("n") >= least, F.col("start") + shards - 1 > step
        sums = stored(sums.where(frequent | unfinished), "phrase-counters")
        places = places_of(sums.where(frequent))
        shared.destroy()
        since[places] = np.minimum(since[places], step)
        if len(places):
            last = min(step + shards, shards * longest - 1)
        waiting = sums.where(~frequent & unfinished)
        step += 1
    found = texts.mapInArrow(_by_language(count_frequent, share(context, since), longest), "lang string, phrase string, words int, n long")
    totals = found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    return stored(totals.where((F.col("n") >= least) | (F.col("words") == 0)), "frequent-phrases")


def collocations(docs: DataFrame, least: int = 10, longest: int = 3, top: int = 2000, covered_percent: int = 50,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Each language's phrases whose words occur together most, compared with how often they occur at all.

    Texts are cut into pieces at ``. , ; : ! ?`` and line ends, and pieces into
    words at blanks and tabs; A-Z count as a-z. A phrase of 2 to ``longest``
    words that occurs ``a`` times, and whose parts occur ``l`` and ``r`` times,
    scores a^2 / (l r) in millionths, at the cut where that is lowest. Phrases
    inside a longer one that makes up ``covered_percent`` of their occurrences
    are left out. Repeated rows count each time; null texts hold nothing, and a
    null language is ``und``.

    Returns the ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``.
    """
    frequent = frequent_phrases(docs, least, longest, text_col, lang_col)
    found = frequent.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))

    def part(first, count):
        return F.array_join(F.slice("w", first, count), " ")

    cuts = found.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(frequent.where("words > 0").select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    # 38 digits hold the products of counts up to 10^15.
    cuts = cuts.withColumn("score", F.expr("(1000000BD * CAST(a AS decimal(16,0)) * CAST(a AS decimal(15,0))) "
                                           "div (CAST(l AS decimal(16,0)) * CAST(r AS decimal(16,0)))"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda first: F.array_join(F.slice("w", first, size), " "))))
    inner = found.where("words > 2").select("lang", F.explode(F.array_distinct(spans)).alias("phrase"), "a")
    covered = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(covered, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True))).select("lang", "phrase", "a", "cut.*")

    # A language may hold most phrases: its best are taken from parts first.
    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    dealt = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    few = dealt.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))).where(F.col("rank") <= top)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    sizes = frequent.where("words = 0").select("lang", "n")
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
