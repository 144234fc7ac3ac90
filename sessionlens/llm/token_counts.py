"""Token counts of a byte-level BPE vocabulary by compiled finite-state transducers.

Two deterministic transducers replace the tokenizer. The first splits text into
the pieces that BPE never merges across. It has eleven states, so a batch of
texts is cut into chunks of equal length, each chunk's map from entry to exit
state is computed for all chunks at once, and a parallel prefix scan composes
the maps into every chunk's true entry state.

The second reads the bytes of all pieces in parallel. Each of its transitions
carries the change in the number of tokens of the piece so far. Its states are
compiled when text first reaches them, since most of those possible never occur.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from sessionlens.llm.texts import text_groups

CHUNK = 256
MAX_STATES = 100_000
MAX_COMPARED = 12

# Character classes: letters by their part in the contractions 's 't 'm 'd 're 've 'll, then the rest.
LETTER, SHORT, R_OR_V, ELL, E, NUMBER, BLANK, SPACE, QUOTE, OTHER, BREAK = range(11)
# States after a character: at a piece's end, inside a run, in white space (one or more characters,
# the last a blank or not), and after a quote that may begin a contraction.
DONE, LETTERS, NUMBERS, OTHERS, ONE_BLANK, ONE_SPACE, BLANKS, SPACES, QUOTED, QUOTED_RV, QUOTED_L = range(11)
STARTS, SPLIT_BEFORE = 1, 2


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point, by the tokenizer library's own edition of Unicode."""
    table = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, range(0x110000)))
    splitter = ByteLevel(add_prefix_space=False)
    for pattern, kind, like in ((r"\p{L}+", LETTER, "a"), (r"\p{N}+", NUMBER, "1"), (r"\s+", SPACE, "")):
        for run in regex.finditer(pattern, every):
            table[run.start() : run.end()] = kind
        # Characters that only newer editions than Python's define are letters or numbers if they join one.
        newer = [c for c in np.flatnonzero(table == kind) if like and unicodedata.category(chr(c)) == "Cn"]
        pieces = splitter.pre_tokenize_str("".join(f"\n{like}{chr(c)}" for c in newer))
        apart = {start for _, (start, _) in pieces}
        for i, c in enumerate(newer):
            if 3 * i + 2 in apart:
                table[c] = OTHER
    for chars, kind in (("stmd", SHORT), ("rv", R_OR_V), ("l", ELL), ("e", E), (" ", BLANK), ("'", QUOTE)):
        table[[ord(c) for c in chars]] = kind
    return table


def _step(state: int, kind: int) -> tuple[int, int]:
    """The next state, and whether a piece starts at this character or, found late, at the one before."""
    letter, white = kind <= E, kind in (BLANK, SPACE)
    run = LETTERS if letter else NUMBERS if kind == NUMBER else OTHERS
    if kind == BREAK:
        return DONE, STARTS | SPLIT_BEFORE * (state in (QUOTED_RV, QUOTED_L))
    fresh = {BLANK: ONE_BLANK, SPACE: ONE_SPACE, QUOTE: QUOTED}.get(kind, run)
    if state == run and not white or state == QUOTED and kind in (QUOTE, OTHER):
        return run, 0
    if state in (ONE_BLANK, ONE_SPACE, BLANKS, SPACES):
        many = state in (BLANKS, SPACES)
        if white:
            return (BLANKS if kind == BLANK else SPACES), 0
        joined = state in (ONE_BLANK, BLANKS)
        return (run if joined else fresh), SPLIT_BEFORE * many | STARTS * (not joined)
    if state == QUOTED and kind == SHORT:
        return DONE, 0
    if state == QUOTED and kind in (R_OR_V, ELL):
        return (QUOTED_RV if kind == R_OR_V else QUOTED_L), 0
    if (state, kind) in ((QUOTED_RV, E), (QUOTED_L, ELL)):
        return DONE, 0
    if state in (QUOTED_RV, QUOTED_L):
        return (LETTERS, SPLIT_BEFORE) if letter else (fresh, SPLIT_BEFORE | STARTS)
    return fresh, STARTS


_MOVES = np.zeros((16, 16), np.uint8)
_MARKS = np.zeros((16, 16), np.uint8)
for _s in range(11):
    for _k in range(11):
        _MOVES[_k, _s], _MARKS[_k, _s] = _step(_s, _k)


def piece_starts(kinds: np.ndarray) -> np.ndarray:
    """True where a piece starts, for a stream of character classes that ends with BREAK."""
    n = -(-len(kinds) // CHUNK)
    padded = np.full(n * CHUNK, BREAK, np.uint8)
    padded[: len(kinds)] = kinds
    steps = np.ascontiguousarray(padded.reshape(n, CHUNK).T).astype(np.intp) * 16
    moves, marks = _MOVES.ravel(), _MARKS.ravel()
    maps = np.tile(np.arange(16, dtype=np.uint8), (n, 1))
    for row in steps:
        maps = moves[row[:, None] + maps]
    reach = 1
    while reach < n:  # after this step, maps[i] goes through up to 2 * reach chunks ending with chunk i
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach].astype(np.intp), 1)
        reach *= 2
    state = np.concatenate([[DONE], maps[:-1, DONE]]).astype(np.intp)
    found = np.empty((CHUNK, n), np.uint8)
    for k, row in enumerate(steps):
        found[k] = marks[row + state]
        state = moves[row + state].astype(np.intp)
    found = found.T.ravel()
    starts = (found & STARTS) > 0
    starts[:-1] |= (found[1:] & SPLIT_BEFORE) > 0
    return starts[: len(kinds)]


class PieceCounter:
    """The transducer over the bytes of a piece, compiled on demand.

    A piece's encoding grows to the right by one rule: the last token of a
    prefix is the one token that ends there and that BPE leaves unmerged behind
    the last token of what precedes it. So a state holds, for every position at which
    a token still open may have started, the token before it and the number of
    tokens up to it. Positions that no longer allow a token are left out, and of
    preceding tokens that allow the same ones the first seen stands for all. At
    ``MAX_STATES`` states the table is cleared and compiling starts again.
    """

    def __init__(self, spec: str):
        data = json.loads(spec)
        self.special = [t["content"] for t in data["added_tokens"]]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in data["added_tokens"]):
            raise ValueError("added tokens that take in neighbouring text are not supported")
        data |= {"added_tokens": [], "pre_tokenizer": None, "post_processor": None, "decoder": None}
        self.bpe = Tokenizer.from_str(json.dumps(data))
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in printable]
        self.letter = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}
        vocabulary = data["model"]["vocab"]
        self.tokens = {t for t in vocabulary if t not in self.special}
        self.longer: dict[str, list[str]] = {t: [] for t in self.tokens}
        for token in self.tokens:
            for i in range(1, len(token)):
                self.longer.setdefault(token[:i], []).append(token)
        self.fits: dict[tuple[str, str], bool] = {}
        self.stand_in: dict[tuple[str, str], str | None] = {}
        self.allowed: dict[tuple[str, tuple[str, ...]], str] = {}
        self.clear()

    def clear(self) -> None:
        self.moves = np.full((1024, 256), -1, np.int32)
        self.gains = np.zeros((1024, 256), np.int8)
        self.states: list[tuple] = []
        self.ids: dict[tuple, int] = {}
        self.state_id((("", "", 0),))

    def state_id(self, state: tuple) -> int:
        at = self.ids.setdefault(state, len(self.states))
        if at == len(self.states):
            self.states.append(state)
            if at == len(self.moves):
                self.moves = np.vstack([self.moves, np.full_like(self.moves, -1)])
                self.gains = np.vstack([self.gains, np.zeros_like(self.gains)])
        return at

    def unmerged(self, before: str, token: str) -> bool:
        key = (before, token)
        if key not in self.fits:
            self.fits[key] = self.encodes(before, token)
        return self.fits[key]

    def encodes(self, before: str, token: str) -> bool:
        return self.bpe.encode(before + token).tokens == ([before, token] if before else [token])

    def alike(self, text: str, before: str) -> str | None:
        """The token that stands for ``before`` ahead of an open ``text``; None if no longer token fits there."""
        key = (text, before)
        if key not in self.stand_in:
            longer = self.longer[text]
            if len(longer) > MAX_COMPARED:
                self.stand_in[key] = before
            else:
                allowed = tuple(t for t in longer if self.encodes(before, t))
                self.stand_in[key] = self.allowed.setdefault((text, allowed), before) if allowed else None
        return self.stand_in[key]

    def compile(self, state: int, byte: int) -> None:
        letter, grown, end = self.letter[byte], [], None
        for text, before, count in self.states[state]:
            text += letter
            if text in self.longer:
                if end is None and text in self.tokens and self.unmerged(before, text):
                    end = (text, count + 1)
                if (stand_in := self.alike(text, before)) is not None:
                    grown.append((text, stand_in, count))
        last, gain = end
        after = tuple((t, b, c - gain) for t, b, c in grown) + (("", last, 0),)
        target = self.state_id(after)
        self.moves[state, byte], self.gains[state, byte] = target, gain

    def count(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Tokens of each piece ``data[start : start + length]``."""
        if len(self.states) > MAX_STATES:
            self.clear()
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        alive = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
        state = np.zeros(len(starts), np.int64)
        total = np.zeros(len(starts), np.int64)
        for k, n in enumerate(alive):
            at = state[:n] * 256 + data[starts[:n] + k]
            target = self.moves.ravel()[at]
            if (missing := target < 0).any():
                for one in np.unique(at[missing]).tolist():
                    self.compile(one >> 8, one & 255)
                target = self.moves.ravel()[at]
            total[:n] += self.gains.ravel()[at]
            state[:n] = target
        counts = np.empty(len(order), np.int64)
        counts[order] = total
        return counts


@lru_cache(maxsize=2)
def piece_counter(spec: str) -> PieceCounter:
    return PieceCounter(spec)


def count_tokens(texts: list[str | None], spec: str) -> np.ndarray:
    """Tokens of each text under the tokenizer whose JSON definition is ``spec``; a null text has none.

    Strings of the tokenizer's added tokens inside a text count as one token each,
    as the tokenizer's own library does by default.
    """
    counter = piece_counter(spec)
    special = regex.compile("|".join(map(regex.escape, sorted(counter.special, key=len, reverse=True))) or r"(?!)")
    parts, owner, extra = [], [], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        for part in special.split(text or ""):
            parts.append(part)
            owner.append(i)
            extra[i] += 1
    extra -= 1
    extra[extra < 0] = 0
    # One character closes each part; its class, not its value, tells it from text.
    joined = "\0".join(parts) + "\0"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _classes()[codes]
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    kinds[ends] = BREAK
    width = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
    first = np.flatnonzero(piece_starts(kinds))
    offset = np.cumsum(width) - width
    starts = offset[first]
    lengths = np.diff(starts, append=offset[-1] + 1)
    whole = kinds[first] != BREAK
    data = np.frombuffer(joined.encode("utf-8", "surrogatepass"), np.uint8)
    counts = np.zeros(len(first), np.int64)
    counts[whole] = counter.count(data, starts[whole], lengths[whole])
    part = np.searchsorted(ends, first)
    return extra + np.bincount(np.asarray(owner)[part], counts, len(texts)).astype(np.int64)


def token_count(spark: SparkSession, text: Column, tokenizer_json: str) -> Column:
    """The number of tokens of each text under the tokenizer file ``tokenizer_json``, read once on the driver.

    A text of any length is counted whole.
    """
    with open(tokenizer_json, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            done = [count_tokens(group, spec.value) for group in text_groups(texts)]
            yield pd.Series(np.concatenate(done) if done else np.zeros(0, np.int64))

    return count(text)
