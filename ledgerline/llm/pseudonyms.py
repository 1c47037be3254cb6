"""Format-preserving pseudonyms for personal data in text.

Card numbers, telephone numbers, dates, IP addresses, e-mail names and secrets
such as access tokens are found by pattern and checked (Luhn digit, real calendar date, octets up to 255). What
passes becomes a number in the range of its format, a keyed
Feistel network permutes that range, and the result is written back in the same
format. Equal values therefore get equal pseudonyms in all documents, different
values different ones, and a card number still has a valid check digit.

Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
EMAIL = r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
CARD = r"(?<![\w.-])(?:\d{16}|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4})(?![\w-])"
PHONE = r"(?<![\w.])(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}(?!\w)"
ADDRESS = r"(?<![\w.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![\w]|\.\d)"
DATE = r"(?<![\w/-])(?:1[89]|2[01])\d{2}-\d{2}-\d{2}(?![\w/-])"
#: A value of 16 characters or more behind a name that says it is secret.
SECRET = r"(?i:token|secret|password|passwd|api[_-]?key)[\"']?\s{0,2}[=:]\s{0,2}[\"']?[A-Za-z0-9+/_-]{16,128}"
ANY = "|".join((EMAIL, CARD, PHONE, ADDRESS, DATE, SECRET))


def permuted(value: Column, left: int, right: int, key: str, tweak: str) -> Column:
    """A keyed permutation of the whole numbers below ``left * right``.

    An unbalanced Feistel network: rounds alternately add a keyed hash of one
    half to the other, modulo that half's size. ``tweak`` separates formats.
    """
    def keyed(half: Column, i: Column, size: int) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(tweak), i.cast("string"), half.cast("string")), 256)
        return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), F.lit(size))

    start = F.struct(F.floor(value / F.lit(right)).cast("long").alias("a"), F.pmod(value, F.lit(right)).cast("long").alias("b"))

    def step(h: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(
            F.when(even, F.pmod(h["a"] + keyed(h["b"], i, left), F.lit(left))).otherwise(h["a"]).alias("a"),
            F.when(even, h["b"]).otherwise(F.pmod(h["b"] + keyed(h["a"], i, right), F.lit(right))).alias("b"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step, lambda h: h["a"] * F.lit(right) + h["b"])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _padded(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def luhn_digit(digits: Column) -> Column:
    """The check digit that belongs after 15 digits."""
    total = F.lit(0)
    for i in range(1, 16):
        d = F.substring(digits, i, 1).cast("int")
        total = total + (F.when(d > 4, d * 2 - 9).otherwise(d * 2) if i % 2 else d)
    return F.pmod(-total, F.lit(10)).cast("string")


def _refilled(found: Column, digits: Column) -> Column:
    """``digits`` put in place of the digits of ``found``, whose separators stay."""
    filled = F.aggregate(F.split(found, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("next")), lambda s, c: F.struct(
        F.concat(s["out"], F.when(c.rlike(r"^\d$"), F.substring(digits, s["next"], 1)).otherwise(c)).alias("out"),
        F.when(c.rlike(r"^\d$"), s["next"] + 1).otherwise(s["next"]).alias("next")), lambda s: s["out"])
    return filled


def card_pseudonym(found: Column, key: str) -> Column:
    """The first digit, which names the card's kind, stays; null if the check digit is wrong."""
    digits = _digits(found)
    body = _padded(permuted(F.substring(digits, 2, 14).cast("long"), 10**7, 10**7, key, "card"), 14)
    new = F.concat(F.substring(digits, 1, 1), body)
    valid = luhn_digit(F.substring(digits, 1, 15)) == F.substring(digits, 16, 1)
    return F.when(valid, _refilled(found, F.concat(new, luhn_digit(new))))


def phone_pseudonym(found: Column, key: str) -> Column:
    """A country code stays; the ten digits after it become any others, as not all numbers in texts have real area codes."""
    digits = _digits(found)
    code = F.when(F.length(digits) == 11, F.lit("1")).otherwise(F.lit(""))
    own = F.substring(F.concat(F.lit("0"), digits), -10, 10)
    new = permuted(own.cast("long"), 100_000, 100_000, key, "phone")
    return _refilled(found, F.concat(code, _padded(new, 10)))


def address_pseudonym(found: Column, key: str) -> Column:
    """Null unless all four numbers are at most 255."""
    parts = F.transform(F.split(found, r"\."), lambda p: p.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda s, p: s * 256 + p)
    new = permuted(number, 65536, 65536, key, "address")
    return F.when(F.array_max(parts) < 256, F.concat_ws(".", *[
        F.shiftright(new, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)]))


def date_pseudonym(found: Column, key: str) -> Column:
    """A day between 1800 and 2199, which are 27 * 5411 days; null if the date does not exist."""
    first = F.lit("1800-01-01").cast("date")
    day = F.datediff(F.try_to_date(found, "yyyy-MM-dd"), first)
    return F.date_format(F.date_add(first, permuted(day, 27, 5411, key, "date").cast("int")), "yyyy-MM-dd")


def email_pseudonym(found: Column, key: str) -> Column:
    """Name and domain both give way to keyed letters, as host names often name people"""
    parts = F.split(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), "@")
    name = F.translate(F.substring(F.sha2(F.concat_ws("|", F.lit(key), parts[0], parts[1]), 256), 1, 16),
                       "0123456789", "ghijklmnop")
    return F.concat(name, F.lit("@mail.invalid"))


def secret_pseudonym(found: Column, key: str) -> Column:
    """As many keyed hexadecimal digits, in capitals if the secret has no small letters; nobody needs the secret back."""
    named = r"^(.*?[=:]\s*[\"']?)([A-Za-z0-9+/_-]+)$"
    secret = F.regexp_extract(found, named, 2)
    digits = F.concat(*[F.sha2(F.concat_ws("|", F.lit(key), F.lit(part), secret), 256) for part in ("secret", "more")])
    new = F.substring(digits, F.lit(1), F.length(secret))
    return F.concat(F.regexp_extract(found, named, 1), F.when(secret.rlike("[a-z]"), new).otherwise(F.upper(new)))


def pseudonym(found: Column, key: str) -> Column:
    """What replaces one match of ``ANY``; the match itself where it proves not to be valid."""
    return F.coalesce(
        F.when(found.rlike(f"^(?:{SECRET})$"), secret_pseudonym(found, key))
        .when(found.contains("@"), email_pseudonym(found, key))
        .when(found.rlike(f"^(?:{DATE})$"), date_pseudonym(found, key))
        .when(found.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), address_pseudonym(found, key))
        .when(F.length(_digits(found)) == 16, card_pseudonym(found, key))
        .otherwise(phone_pseudonym(found, key)), found)


def pseudonymised(text: Column, key: str) -> Column:
    """``text`` with all its personal data replaced; null stays null and other text stays as it is."""
    pieces = F.split(text, ANY, -1)
    found = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda m: pseudonym(m, key))
    joined = F.array_join(F.zip_with(pieces, found, lambda p, m: F.concat(p, F.coalesce(m, F.lit("")))), "")
    return F.when(text.rlike(ANY), joined).otherwise(text)


def pseudonymise_documents(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``text_col`` pseudonymised under ``key``; rows, order and other columns stay.

    Keep the key secret and use one key for all tables whose values must link.
    """
    return docs.withColumn(text_col, pseudonymised(docs[text_col], key))
