"""URL filter lists held as cascades of Bloom filters.

A plain Bloom filter sometimes accepts a key that was never listed. A cascade
removes those errors for a known set of keys: level 0 encodes the listed keys,
level 1 the corpus keys that level 0 accepts wrongly, level 2 the listed keys
that level 1 accepts, and so on until a level makes no error. A key's answer
is decided by the first level that does not hold it. For every key of the
corpus the answer is exact, and looking it up needs no join.

Everything here is DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored

BITS_PER_KEY = 12
HASHES = 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_keys(host: Column, path: Column) -> Column:
    """Every rule that could fit a URL: each parent domain with each path prefix that ends in ``/``."""
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    parts = F.split(path, "/")
    prefixes = F.when(F.size(parts) > 1, F.transform(
        F.sequence(F.lit(1), F.size(parts) - 1),
        lambda i: F.concat(F.array_join(F.slice(parts, F.lit(1), i), "/"), F.lit("/"))))
    return F.coalesce(F.flatten(F.transform(hosts, lambda h: F.transform(prefixes, lambda p: F.concat(h, p)))),
                      F.array().cast("array<string>"))


@dataclass(frozen=True)
class BloomFilter:
    """``words`` holds ``64 * len(words)`` bits; ``salt`` makes the hashes of each level differ."""

    words: tuple[int, ...]
    salt: int

    def holds(self, key: Column) -> Column:
        words = F.lit(np.array(self.words, dtype=np.int64))
        bits = [F.pmod(F.xxhash64(key, F.lit(self.salt + i)), F.lit(64 * len(self.words))) for i in range(HASHES)]
        tests = [F.expr("1L").bitwiseAND(_shift(F.element_at(words, (F.floor(b / 64) + 1).cast("int")), b % 64)) == 1
                 for b in bits]
        out = tests[0]
        for t in tests[1:]:
            out = out & t
        return out


def _shift(word: Column, by: Column) -> Column:
    return F.call_function("shiftright", word, by.cast("int"))


def build_filter(keys: DataFrame, salt: int) -> BloomFilter | None:
    """A filter over the distinct ``key`` values, or None if there are none.

    Only the filter's words come to the driver: 12 bits for each key.
    """
    n = keys.select(F.count_distinct("key")).first()[0]
    if not n:
        return None
    size = max(1, -(-n * BITS_PER_KEY // 64))
    bit = F.explode(F.array(*[F.pmod(F.xxhash64("key", F.lit(salt + i)), F.lit(64 * size)) for i in range(HASHES)]))
    rows = (keys.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / 64).alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, CAST(bit % 64 AS INT)))").alias("bits")).collect())
    words = [0] * size
    for r in rows:
        words[r["word"]] = r["bits"]
    return BloomFilter(tuple(words), salt)


@dataclass(frozen=True)
class FilterCascade:
    levels: tuple[BloomFilter, ...]

    def contains(self, key: Column) -> Column:
        """Whether ``key`` is listed; exact for keys of the corpus that the cascade was built over."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for depth in range(len(self.levels) - 1, -1, -1):
            answer = F.when(~self.levels[depth].holds(key), F.lit(depth % 2 == 1)).otherwise(answer)
        return answer


def build_cascade(listed: DataFrame, corpus_keys: DataFrame, first_salt: int = 0) -> FilterCascade:
    """The cascade for the ``key`` values of ``listed`` that is exact on all ``key`` values of ``corpus_keys``."""
    inside = stored(listed.select("key").where("key IS NOT NULL").distinct(), "filter-listed")
    level = build_filter(inside, first_salt)
    if level is None:
        return FilterCascade(())
    levels = [level]
    outside = corpus_keys.select("key").where(level.holds(F.col("key"))).distinct()
    outside = stored(outside.join(inside, "key", "left_anti"), "filter-errors")
    wrong, other = outside, inside
    while (level := build_filter(wrong, first_salt + HASHES * len(levels))) is not None:
        levels.append(level)
        wrong, other = other.where(level.holds(F.col("key"))), wrong
    return FilterCascade(tuple(levels))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has ``rule`` (host and path in one string, the path ending in
    ``/``) and ``verdict`` (``allow`` or ``block``). A rule fits its host and
    all subdomains where the URL's path starts with the rule's; the longest
    fitting rule decides. URLs that no rule fits, null ones included, get a
    null rule and ``default``. Columns of ``pages`` with those four names are
    replaced; repeated rows are judged one by one.
    """
    if rules.where("rule IS NULL OR rule NOT LIKE '%/'").limit(1).count():
        raise ValueError("a rule is a host and a path that ends in '/'")
    kept = [pages[c].alias(c) for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    split = pages.select(*kept, url_host(pages[url_col]).alias("host"), url_path(pages[url_col]).alias("path"))
    keys = split.select(F.explode(rule_keys(F.col("host"), F.col("path"))).alias("key"))
    listed = build_cascade(rules.select(F.col("rule").alias("key")), keys)
    blocked = build_cascade(rules.where("verdict = 'block'").select(F.col("rule").alias("key")), keys, 1000)
    fitting = F.filter(rule_keys(F.col("host"), F.col("path")), listed.contains)
    longest = F.array_max(F.transform(fitting, lambda k: F.struct(F.length(k).alias("n"), k.alias("k"))))["k"]
    judged = split.withColumn("rule", longest)
    return judged.withColumn("verdict", F.when(F.col("rule").isNull(), F.lit(default))
                             .when(blocked.contains(F.col("rule")), F.lit("block")).otherwise(F.lit("allow")))
