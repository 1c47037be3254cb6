"""License statements in documents, by known sentences and their order.

A text is cut into sentences, which are normalised: A-Z in lower case, marks and
runs of white space as one space. A known sentence becomes its identifier, and
the document a sequence of identifiers. Rules name the licences: a rule is an
ordered sequence of identifiers, and where several rules start at the same
sentence, the longest names the licence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sentence identifier and the pattern of the normalised sentence.
SENTENCES = {
    "mit-ref": r"(?:this \w+ is )?(?:released|licensed|distributed|available) under the (?:terms of the )?mit license",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software .*",
    "mit-notice": r"the above copyright notice and this permission notice shall be included in all copies .*",
    "as-is": r"the software is provided as is without warranty of any kind .*",
    "apache2-ref": r"(?:this \w+ is )?licensed under the apache license version 2 0(?: the license)?",
    "apache2-comply": r"you may not use this file except in compliance with the license",
    "apache2-copy": r"you may obtain a copy of the license at(?: .*)?",
    "gpl3-ref": r"(?:this \w+ is )?(?:released|licensed|distributed) under the gnu general public license version 3(?: 0)?",
    "gpl-free": r"this program is free software you can redistribute it and or modify it under the terms of the gnu general public license .*",
    "free-software": r"this program is free software",
    "gpl-redistribute": r"you can redistribute it and or modify it under the terms of the gnu general public license .*",
    "cc-by-nc4-ref": r"(?:this \w+ is )?licensed under (?:a )?(?:cc by nc|creative commons attribution noncommercial) 4 0.*",
    "cc-by4-ref": r"(?:this \w+ is )?licensed under (?:a )?(?:cc by|creative commons attribution) 4 0.*",
    "bsd-redistribute": r"redistribution and use in source and binary forms with or without modification are permitted .*",
    "bsd-endorse": r"neither the name of .* may be used to endorse or promote products .*",
    "all-rights": r"(?:copyright .*)?all rights reserved",
}

#: Licence name and the sentence identifiers that state it, in order.
RULES = [
    ("MIT", ("mit-ref",)),
    ("MIT", ("mit-grant", "mit-notice", "as-is")),
    ("Apache-2.0", ("apache2-ref",)),
    ("Apache-2.0", ("apache2-ref", "apache2-comply", "apache2-copy")),
    ("GPL-3.0", ("gpl3-ref",)),
    ("GPL", ("gpl-free",)),
    ("GPL", ("gpl-redistribute",)),
    ("GPL", ("free-software", "gpl-redistribute")),
    ("CC-BY-NC-4.0", ("cc-by-nc4-ref",)),
    ("CC-BY-4.0", ("cc-by4-ref",)),
    ("BSD-2-Clause", ("bsd-redistribute",)),
    ("BSD-3-Clause", ("bsd-redistribute", "bsd-endorse")),
    ("All rights reserved", ("all-rights",)),
]

#: Every known sentence has one of these, so that other texts are not cut into sentences.
HINT = r"(?i)licen[sc]|permission|warranty|copyright|rights reserved|free software|redistribution|endorse"
# A sentence ends at a line's end or at a mark before white space; wrapped lines of one sentence are joined first.
_SENTENCE_END = r"(?<=[.!?;:])\s+|\n\s*\n|\n(?=\p{Lu})"


def normalised(sentence: Column) -> Column:
    lower = F.translate(sentence, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.trim(F.regexp_replace(lower, r"[^\p{L}\p{N}]+", " "))


def sentence_identifier(sentence: Column) -> Column:
    """The identifier of a normalised sentence; null if it is not a known one."""
    out = F.lit(None).cast("string")
    for name, pattern in reversed(SENTENCES.items()):
        out = F.when(sentence.rlike(f"^(?:{pattern})$"), F.lit(name)).otherwise(out)
    return out


def license_statements(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each statement: the id, ``license``, ``sentences`` (identifiers) and ``position``.

    ``position`` counts the document's known sentences from 0. A known sentence
    that no rule starts with or covers is reported with a null licence. Null
    and empty texts have no statements; repeated rows each report theirs.
    """
    parts = F.filter(F.split(docs[text_col], _SENTENCE_END), lambda s: s.rlike(HINT))
    known = F.filter(F.transform(F.transform(parts, normalised), sentence_identifier), lambda s: s.isNotNull())
    found = docs.where(docs[text_col].rlike(HINT)).select(docs[id_col].alias("id"), known.alias("known"))

    def rule_at(sequence: Column, at: Column) -> Column:
        out = F.struct(F.lit(None).cast("string").alias("license"), F.lit(1).alias("n"))
        for name, ids in sorted(RULES, key=lambda r: len(r[1])):
            fits = F.slice(sequence, at, len(ids)) == F.array(*map(F.lit, ids))
            out = F.when(fits, F.struct(F.lit(name).alias("license"), F.lit(len(ids)).alias("n"))).otherwise(out)
        return out

    # Walk along the sequence; sentences inside a matched rule start no rule of their own.
    kind = "array<struct<license:string,n:int,at:int>>"
    start = F.struct(F.array().cast(kind).alias("out"), F.lit(1).alias("next"))

    def step(s: Column, at: Column) -> Column:
        rule = rule_at(F.col("known"), at)
        row = F.array(F.struct(rule["license"].alias("license"), rule["n"].alias("n"), at.alias("at")))
        return F.when(at < s["next"], s).otherwise(
            F.struct(F.concat(s["out"], row).alias("out"), (at + rule["n"]).alias("next")))

    rules = F.aggregate(F.sequence(F.lit(1), F.size("known")), start, step, lambda s: s["out"])
    rows = found.where(F.size("known") > 0).select("id", "known", F.explode(rules).alias("r"))
    return rows.select(F.col("id").alias(id_col), F.col("r.license").alias("license"),
                       F.slice("known", F.col("r.at"), F.col("r.n")).alias("sentences"),
                       (F.col("r.at") - 1).alias("position"))
