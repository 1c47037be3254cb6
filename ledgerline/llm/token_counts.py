"""Counting tokens with a byte-level BPE tokenizer compiled into two finite-state transducers.

The first transducer parts a text into words, as the tokenizer's pattern does:
its transitions tell where a word begins. Each character stands for a map from
states to states, and all products of these maps have numbers of their own, so
a chunk of text becomes one number. A parallel prefix scan multiplies the
chunks' maps, which gives the state at which each chunk begins, and then all
chunks are read at once.

The second transducer reads the bytes of a word. Each transition carries the
change in the number of tokens, so a word's count is the sum along its path.
Its states are compiled when a word first needs them.
"""

from __future__ import annotations

import json
import re
import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.sharing import opened, share
from ledgerline.llm.words import mix
from ledgerline.session import ship_python_code

#: Characters read together, and the length of a chunk of them.
SLICE, CHUNK = 1 << 20, 256
#: Compiled transitions, and counts of words, kept in a task; beyond that, they are built up anew.
TRANSITIONS, WORDS = 300_000, 2_000_000
#: Stands between texts; no text holds a lone surrogate.
END_MARK = "\udfff"
#: White space of the tokenizer's pattern, besides the blank.
WHITE_SPACE = [*range(0x09, 0x0E), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Classes of characters; a contraction is an apostrophe with s, t, m, d, re, ve or ll behind it.
LETTER, NUMBER, OTHER, BLANK, SPACE, APOSTROPHE, STMD, RV, E, L, END = range(11)
# States, named for what has been read of the present word.
(NOTHING, LETTERS, NUMBERS, MARKS, ONE_BLANK, ONE_SPACE, SPACES_BLANK, SPACES, QUOTE, QUOTE_RV, QUOTE_L) = range(11)
# What a transition says: a word begins at this character, at the one before, or at both.
HERE, BEFORE = 1, 2


def _first_of(kind: int) -> int:
    """The state after a word's first character."""
    return {NUMBER: NUMBERS, OTHER: MARKS, BLANK: ONE_BLANK, SPACE: ONE_SPACE, APOSTROPHE: QUOTE, END: NOTHING}.get(kind, LETTERS)


def word_step(state: int, kind: int) -> tuple[int, int]:
    """The next state and what is known of where words begin."""
    letter, white = kind in (LETTER, STMD, RV, E, L), kind in (BLANK, SPACE)
    if state == LETTERS and letter or state == NUMBERS and kind == NUMBER or state == MARKS and kind in (OTHER, APOSTROPHE):
        return state, 0
    if state in (ONE_BLANK, ONE_SPACE, SPACES_BLANK, SPACES):
        if white:
            return (SPACES_BLANK if kind == BLANK else SPACES), 0
        # The last of several spaces leaves the others; a blank goes with the word behind it.
        parted = BEFORE if state in (SPACES_BLANK, SPACES) and kind != END else 0
        if state in (ONE_BLANK, SPACES_BLANK) and kind != END:
            return (MARKS if kind == APOSTROPHE else _first_of(kind)), parted
        return _first_of(kind), parted | HERE
    if state == QUOTE:
        if kind in (OTHER, APOSTROPHE):
            return MARKS, 0
        if kind == STMD:
            return NOTHING, 0
        if kind in (RV, L):
            return (QUOTE_RV if kind == RV else QUOTE_L), 0
    if state in (QUOTE_RV, QUOTE_L):
        if kind == (E if state == QUOTE_RV else L):
            return NOTHING, 0
        return (LETTERS, BEFORE) if letter else (_first_of(kind), BEFORE | HERE)
    return _first_of(kind), HERE


def _character_classes() -> np.ndarray:
    """The class of every code point.

    The library may know newer letters than Python does, so it is asked about
    those without a name in the planes that hold letters.
    """
    from tokenizers import pre_tokenizers

    classes = np.full(0x110000, OTHER, dtype=np.uint8)
    unnamed = []
    for code in range(0x110000):
        category = unicodedata.category(chr(code))
        if category[0] in "LN":
            classes[code] = LETTER if category[0] == "L" else NUMBER
        elif category == "Cn" and code < 0x40000:
            unnamed.append(chr(code))
    split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True).pre_tokenize_str
    text = "".join(unnamed)
    for _, (start, stop) in split(text):
        for kind, sample in ((LETTER, "a"), (NUMBER, "1")):
            if len(split(sample + text[start])) == 1:
                classes[[ord(c) for c in text[start:stop]]] = kind
    classes[WHITE_SPACE] = SPACE
    for letters, kind in ((" ", BLANK), ("'", APOSTROPHE), ("stmd", STMD), ("rv", RV), ("e", E), ("l", L), (END_MARK, END)):
        classes[[ord(c) for c in letters]] = kind
    return classes


class WordStarts:
    """The compiled first transducer."""

    def __init__(self):
        self.classes = _character_classes()
        steps = [[word_step(s, c) for c in range(11)] for s in range(11)]
        self.moves = np.array([[s for s, _ in row] for row in steps], dtype=np.uint8).ravel()
        self.marks = np.array([[m for _, m in row] for row in steps], dtype=np.uint8).ravel()
        # All maps that a run of characters can stand for, beginning with the one that changes nothing.
        maps, number, then = [tuple(range(11))], {tuple(range(11)): 0}, []
        for known in maps:
            row = []
            for c in range(11):
                after = tuple(steps[s][c][0] for s in known)
                if after not in number:
                    number[after] = len(maps)
                    maps.append(after)
                row.append(number[after])
            then.append(row)
        self.then = np.array(then, dtype=np.int32).ravel()
        self.product = np.array([[number[tuple(b[s] for s in a)] for b in maps] for a in maps], dtype=np.int32)
        self.from_start = np.array([m[NOTHING] for m in maps], dtype=np.int32)

    def find(self, codes: np.ndarray) -> np.ndarray:
        """The places in an array of code points at which words begin."""
        chunks = -(-len(codes) // CHUNK)
        kinds = np.full(chunks * CHUNK, END, dtype=np.int32)
        kinds[:len(codes)] = self.classes[codes]
        kinds = np.ascontiguousarray(kinds.reshape(chunks, CHUNK).T)
        maps = np.zeros(chunks, dtype=np.int32)
        for kind in kinds:
            maps = self.then[maps * 11 + kind]
        reach = 1
        while reach < chunks:
            maps[reach:] = self.product[maps[:-reach], maps[reach:]]
            reach *= 2
        state = np.concatenate([[NOTHING], self.from_start[maps[:-1]]]).astype(np.int32)
        said = np.empty((CHUNK, chunks), dtype=np.uint8)
        for i, kind in enumerate(kinds):
            move = state * 11 + kind
            said[i], state = self.marks[move], self.moves[move].astype(np.int32)
        said = said.T.ravel()[:len(codes)]
        begins = (said & HERE) > 0
        begins[:-1] |= (said[1:] & BEFORE) > 0
        return np.flatnonzero(begins)


class TokenCounter:
    """Counts tokens as the ``tokenizers`` library does, by the text of a tokenizer definition.

    It takes byte-level BPE without normalisation. Other definitions raise
    ``ValueError``.
    """

    def __init__(self, definition: str):
        found = json.loads(definition)
        model, split = found["model"], found["pre_tokenizer"] or {}
        plain = not any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix",
                                               "byte_fallback", "ignore_merges"))
        if (model.get("type") != "BPE" or not plain or found["normalizer"] or split.get("type") != "ByteLevel"
                or split.get("add_prefix_space") or not split.get("use_regex", True)):
            raise ValueError("only byte-level BPE without normalisation can be compiled")
        added = found["added_tokens"]
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError("added tokens that depend on their surroundings cannot be compiled")
        by_length = sorted((t["content"] for t in added), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, by_length))) if added else None
        self.word_starts = WordStarts()
        self._read_merges(model["vocab"], [m.split(" ") if isinstance(m, str) else m for m in model["merges"]])
        self._forget()
        self.seen, self.seen_counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)

    def _read_merges(self, vocabulary: dict[str, int], merges: list[list[str]]) -> None:
        # The vocabulary writes printable bytes as themselves and the others, in order, as characters from 256 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        letters = {chr(b): b for b in printable}
        letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
        self.rank, parts = {}, {}
        for rank, (left, right) in enumerate(merges):
            pair = vocabulary[left], vocabulary[right]
            self.rank[pair] = rank
            if parts.setdefault(vocabulary[left + right], pair) != pair:
                raise ValueError("a token with two merges cannot be compiled")
        #: A token's last pieces from its last byte up to itself, each with the rank of the merge that ends it; and the first.
        self.last_pieces, self.first_pieces = {}, {}
        self.tree: dict[int, int] = {}
        self.token_at: dict[int, int] = {}
        whole, nodes = set(), 1
        order = [vocabulary[c] for c in letters] + [vocabulary[a + b] for a, b in merges]
        text = {i: t for t, i in vocabulary.items()}
        for token in order:
            pair = parts.get(token)
            for pieces, side in ((self.last_pieces, 1), (self.first_pieces, 0)):
                inner = pieces[pair[side]] if pair else ()
                pieces[token] = (*inner[:-1], *((p, self.rank[pair]) for p, _ in inner[-1:]), (token, np.inf))
            if pair and not (whole.issuperset(pair) and self._first_merge(*pair) == self.rank[pair]):
                continue  # Its own bytes give other tokens, so no text does.
            whole.add(token)
            node = 0
            for letter in text[token]:
                edge = node << 8 | letters[letter]
                if edge not in self.tree:
                    self.tree[edge], nodes = nodes, nodes + 1
                node = self.tree[edge]
            self.token_at[node] = token
        self.inner_nodes = {edge >> 8 for edge in self.tree}

    def _first_merge(self, left: int, right: int) -> int | None:
        """The first merge across the border of two tokens side by side; None if they stay apart."""
        ends, begins = self.last_pieces[left], self.first_pieces[right]
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = ends[i], begins[j]
            rank = self.rank.get((a, b))
            if rank is not None and rank < a_until and rank <= b_until:
                return rank
            if a_until == b_until == np.inf:
                return None
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def _forget(self) -> None:
        # A state lists where the next token may begin: the tree's node for the bytes since then, the token
        # before, and how many tokens the word has beyond that one.
        self.states = [((0, None, 0),)]
        self.number = {self.states[0]: 0}
        self.steps: dict[int, tuple[int, int]] = {}

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """The transition of a state by a byte.

        A prefix of a word has one last token only: the one that ends here and
        stays apart from the token before it.
        """
        open_places, last, change = [], None, 0
        for node, before, beyond in self.states[state]:
            node = self.tree.get(node << 8 | byte)
            if node is None:
                continue
            if node in self.inner_nodes:
                open_places.append((node, before, beyond))
            token = self.token_at.get(node)
            if last is None and token is not None and (before is None or self._first_merge(before, token) is None):
                last, change = token, 1 - beyond
        after = (*((node, before, beyond + change) for node, before, beyond in open_places), (0, last, 0))
        if after not in self.number:
            self.number[after] = len(self.states)
            self.states.append(after)
        step = self.steps[state << 8 | byte] = self.number[after], change
        return step

    def count_word(self, word: bytes) -> int:
        """The number of tokens of one word."""
        if len(self.steps) > TRANSITIONS:
            self._forget()
        steps, state, total = self.steps, 0, 0
        for byte in word:
            state, change = steps.get(state << 8 | byte) or self._compile(state, byte)
            total += change
        return total

    def _count_parts(self, parts: list[str]) -> np.ndarray:
        text = END_MARK.join(parts) + END_MARK
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        starts = self.word_starts.find(codes)
        lengths = np.diff(starts, append=len(codes))
        places = np.arange(len(codes)) - np.repeat(starts, lengths)
        hashes = np.add.reduceat(mix(codes.astype(np.uint64) << np.uint64(32) | places.astype(np.uint64)), starts)
        ends = np.flatnonzero(codes == ord(END_MARK))
        is_word = codes[starts] != ord(END_MARK)
        starts, lengths, hashes = starts[is_word], lengths[is_word], hashes[is_word]
        counts = self._count_distinct(text, starts, lengths, hashes)
        return np.bincount(np.searchsorted(ends, starts), counts, len(parts)).astype(np.int64)

    def _count_distinct(self, text: str, starts: np.ndarray, lengths: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Each word's tokens; equal words, told by a 64-bit hash, are counted once and remembered."""
        words, first, same = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.seen, words)
        known = np.zeros(len(words), dtype=bool)
        known[at < len(self.seen)] = self.seen[at[at < len(self.seen)]] == words[at < len(self.seen)]
        counts = np.zeros(len(words), dtype=np.int64)
        counts[known] = self.seen_counts[at[known]]
        new = first[~known]
        counts[~known] = [self.count_word(text[a:a + n].encode()) for a, n in zip(starts[new].tolist(), lengths[new].tolist())]
        if len(self.seen) > WORDS:
            self.seen, self.seen_counts = words, counts
        else:
            self.seen = np.insert(self.seen, at[~known], words[~known])
            self.seen_counts = np.insert(self.seen_counts, at[~known], counts[~known])
        return counts[same]

    def count(self, texts) -> np.ndarray:
        """The number of tokens of each text; nothing for None."""
        totals = np.zeros(len(texts), dtype=np.int64)
        parts, owners, size = [], [], 0
        for i, text in enumerate(texts):
            pieces = self.added.split(text or "") if self.added else [text or ""]
            totals[i] = len(pieces) - 1
            for piece in pieces:
                for part in _slices(piece):
                    parts.append(part)
                    owners.append(i)
                    size += len(part) + 1
                    if size >= SLICE:
                        np.add.at(totals, owners, self._count_parts(parts))
                        parts, owners, size = [], [], 0
        if parts:
            np.add.at(totals, owners, self._count_parts(parts))
        return totals


#: A word always begins at white space behind something else, so texts can be cut there.
SAFE_CUT = re.compile(r"(?<=\S)[ \t\n]")


def _slices(text: str):
    at = 0
    while len(text) - at > SLICE:
        cut = SAFE_CUT.search(text, at + SLICE)
        if not cut:
            break
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:] if at else text


def tokens_of(docs: DataFrame, tokenizer_json: str, text_col: str = "text") -> Column:
    """The number of tokens of each text, without tokens added around it; 0 for null and empty texts.

    ``tokenizer_json`` is the text of a tokenizer definition. The strings of
    added tokens count as one token each where a text holds them. Texts of any
    length are read whole, a slice at a time, and each row is counted for itself.
    """
    ship_python_code()
    counter = share(docs.sparkSession.sparkContext, TokenCounter(tokenizer_json))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(opened(counter).count(texts.tolist()))

    return count(docs[text_col])
