"""Byte-level BPE token ids and exact token counts of every prefix of a text.

A text is cut into chunks before every single space that stands between two
visible characters. The tokenizer's own splitting always breaks there, so the
tokens of a text are the tokens of its chunks, and words seen before cost one
dictionary lookup.

Token counts come from dynamic programming over prefixes. The encoding of a
prefix ends in exactly one token whose predecessor, the last token of the
remaining shorter prefix, may stand beside it: encoding the two together gives
the same two tokens. The count of a prefix is one more than that of the
shorter one. With the count of every prefix at hand, "how many tokens do the
first n characters take" and "how much text fits into a budget" need no
further encoding.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain, filterfalse
from operator import sub
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

# Characters that the tokenizer's split pattern takes as white space.
WHITE = r"\t\n\v\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WHITE_RUN = re.compile(f"[{WHITE}]{{2,}}")
CHUNK_START = re.compile(rf"(?<=[^{WHITE}\x1c-\x1f])(?= [^{WHITE}\x1c-\x1f])")
# Contractions that the split pattern keeps whole once they are complete.
LONG_CONTRACTIONS = ("'re", "'ve", "'ll")
# A space and a word of plain letters, with one sign at most behind it.
LETTERS = re.compile(r" ([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]?)")
CACHED_LENGTH = 60


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class ChunkCache:
    """One bytes value per chunk of text, joined in text order.

    Subclasses compute the values; values of chunks over ``CACHED_LENGTH``
    characters are not kept, and the cache starts anew when it is full, so
    its memory is bounded.
    """

    cached_chunks = 400_000

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes | None] = {}

    def values(self, chunks: list[str]) -> Iterable[bytes]:
        """The value of each chunk, given with its leading space."""
        raise NotImplementedError

    def joined(self, texts: list[str]) -> list[bytes]:
        """The joined chunk values of each text."""
        words = [text.split(" ") for text in texts]
        firsts = self.values([w[0] for w in words])
        if len(self.known) > self.cached_chunks:
            self.known.clear()
        known = self.known
        fresh = set(filterfalse(known.__contains__, chain.from_iterable(w[1:] for w in words)))
        # An empty word, or one with white space at an end, is not a chunk of its own.
        odd = {w for w in fresh if not w or w[0].isspace() or w[-1].isspace()}
        known.update(dict.fromkeys(odd))
        plain = sorted(fresh - odd)
        known.update(zip(plain, self.values([" " + w for w in plain])))
        out = []
        for text, parts, first in zip(texts, words, firsts):
            rest = list(map(known.__getitem__, parts[1:]))
            if None in rest or parts[0][-1:].isspace():
                out.append(b"".join(self._uneven(text)))
            else:
                rest.insert(0, first)
                out.append(b"".join(rest))
        for word in plain:
            if len(word) > CACHED_LENGTH:
                del known[word]
        return out

    def _uneven(self, text: str) -> Iterator[bytes]:
        """Chunk values of a text in which some white space is more than one space."""
        for chunk in CHUNK_START.split(text):
            value = self.known.get(chunk[1:]) if chunk[:1] == " " else None
            yield next(iter(self.values([chunk]))) if value is None else value


class TokenIds(ChunkCache):
    """Token ids of texts as little-endian unsigned 32-bit numbers."""

    cached_chunks = 1_000_000

    def __init__(self, path: str):
        super().__init__(path)
        vocab = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocab.values()) + 1, dtype=bool)
        self.opens[[i for token, i in vocab.items() if token.startswith("Ġ")]] = True

    def values(self, chunks: list[str]) -> Iterable[bytes]:
        if len(chunks) > 8 and all(c[:1] == " " for c in chunks):
            # Encoded as one text, and cut again before each token that opens with a space.
            ids = self._encode("".join(chunks))
            cuts = np.flatnonzero(self.opens[ids])
            if len(cuts) == len(chunks):
                data, ends = ids.tobytes(), [*(cuts[1:] * 4).tolist(), len(ids) * 4]
                return [data[a:b] for a, b in zip([0, *ends[:-1]], ends)]
        return [self._encode(c).tobytes() for c in chunks]

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")


def by_character(text: str, steps: Iterable[int]) -> list[int]:
    """Steps from byte to byte of ``text`` as steps from character to character."""
    sums, ends = [0, *accumulate(steps)], accumulate(len(c.encode()) for c in text)
    counts = [sums[end] for end in ends]
    return list(map(sub, counts, [0, *counts]))


class PrefixSteps(ChunkCache):
    """Changes of the token count from each prefix of a text to the next, as 16-bit numbers.

    Their running sum is the exact token count of every prefix; a count falls
    where one more character lets several tokens merge.
    """

    def __init__(self, path: str):
        super().__init__(path)
        self.model, self.splitter = self.tokenizer.model, self.tokenizer.pre_tokenizer
        self.special = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len)
        self.vocab = {t: i for t, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if t not in self.special}
        self.names = {i: t for t, i in self.vocab.items()}
        lengths: dict[str, set[int]] = {}
        for token in self.vocab:
            if len(token) > 2:
                lengths.setdefault(token[-3:], set()).add(len(token))
        # Two and one characters are always tried last.
        self.lengths = {end: (*sorted(found, reverse=True), 2, 1) for end, found in lengths.items()}
        # How the vocabulary writes letters of several bytes.
        accented = filter(str.isalpha, map(chr, range(0xC0, 0x100)))
        self.spelling = str.maketrans({c: self.splitter.pre_tokenize_str(c)[0][0] for c in accented})
        self.beside: dict[int, bool] = {}
        # The last piece, with the last token and the count of each of its prefixes.
        self.piece, self.last, self.steps = "", [-1], [0]
        self.piece_steps = lru_cache(self.cached_chunks // 4)(self._piece)

    def values(self, chunks: list[str]) -> Iterable[bytes]:
        words = list(map(LETTERS.fullmatch, chunks))
        if any(words):
            # The tokenizer keeps a space and the letters after it in one piece, and any sign behind them in the next.
            others = iter(self._cut([c for c, w in zip(chunks, words) if not w]))
            return [self._word(w) if w else next(others) for w in words]
        return self._cut(chunks)

    def _word(self, match: re.Match) -> bytes:
        letters, sign = match.groups()
        steps = self._piece("Ġ" + letters.translate(self.spelling))
        if not letters.isascii():
            steps = by_character(" " + letters, steps)
        return array("h", (*steps, *(1 for _ in sign))).tobytes()

    def _cut(self, chunks: list[str]) -> list[bytes]:
        """Values of chunks that the tokenizer has to split itself."""
        if not chunks:
            return []
        text = "".join(chunks)
        if len(chunks) > 1 and (any(s in text for s in self.special) or any(c[:1] != " " for c in chunks)):
            return [self._cut([c])[0] for c in chunks]
        data = np.diff(self.counts(text), prepend=0).astype("<i2").tobytes()
        ends = list(accumulate(2 * len(c) for c in chunks))
        return [data[a:b] for a, b in zip([0, *ends[:-1]], ends)]

    def counts(self, text: str) -> np.ndarray:
        """Token count of each non-empty prefix of ``text``, which may hold special strings."""
        out, base = [], 0
        while self.special:
            found = min(((text.find(s), -len(s), s) for s in self.special if s in text), default=None)
            if found is None:
                break
            at, size = found[0], len(found[2])
            part = self._plain(text[: at + size - 1])
            out.append(base + part)
            base += (int(part[at - 1]) if at else 0) + 1
            out.append(np.array([base]))
            text = text[at + size :]
        return np.concatenate([*out, base + self._plain(text)])

    def _plain(self, text: str) -> np.ndarray:
        steps: list[int] = []
        for piece, (start, end) in self.splitter.pre_tokenize_str(text) if text else ():
            found = self.piece_steps(piece)
            if len(piece) != end - start:  # several bytes in some characters
                found = by_character(text[start:end], found)
            elif text[start:end] in LONG_CONTRACTIONS:
                found = (1, 1, sum(found) - 2)
            steps += found
        counts = np.cumsum(np.array(steps, dtype=np.int64))
        for run in WHITE_RUN.finditer(text):
            # A prefix that ends in white space has all of it in one piece.
            start, at = run.start(), -1
            before = int(counts[start - 1]) if start else 0
            inside = list(accumulate(self.piece_steps("".join(p for p, _ in self.splitter.pre_tokenize_str(run[0])))))
            for k, char in enumerate(run[0]):
                at += len(char.encode())
                if start + k + 1 < len(text):
                    counts[start + k] = before + inside[at]
        return counts

    def _piece(self, piece: str) -> tuple[int, ...]:
        """Steps of the token count over one piece, by dynamic programming over its bytes.

        What the piece before had in common with the start of this one is not
        worked out again; new words therefore come in sorted order.
        """
        get, beside, lengths, last, counts = self.vocab.get, self.beside, self.lengths.get, self.last, self.steps
        same = len(commonprefix((self.piece, piece)))
        del last[same + 1 :], counts[same + 1 :]
        self.piece = piece
        for end in range(same + 1, len(piece) + 1):
            for size in lengths(piece[end - 3 : end], (2, 1)) if end > 2 else (2, 1)[2 - end :]:
                if size <= end and (token := get(piece[end - size : end])) is not None:
                    before = last[end - size]
                    fits = beside.get(before << 32 | token)
                    if fits or (fits is None and self._may_follow(before, token)):
                        last.append(token)
                        counts.append(counts[end - size] + 1)
                        break
        return tuple(map(sub, counts[1:], counts))

    def _may_follow(self, before: int, token: int) -> bool:
        if len(self.beside) > self.cached_chunks:
            self.beside.clear()
        both = [token] if before < 0 else [before, token]
        found = [t.id for t in self.model.tokenize("".join(self.names[i] for i in both))] == both
        self.beside[before << 32 | token] = found
        return found


@lru_cache(maxsize=1)
def token_ids(path: str) -> TokenIds:
    """The encoder of this process, with the words it knows by now."""
    return TokenIds(path)


@lru_cache(maxsize=1)
def prefix_steps(path: str) -> PrefixSteps:
    """The prefix counter of this process, with the words it knows by now."""
    return PrefixSteps(path)


def text_slices(batches: Iterable[pa.RecordBatch], characters: int = 2_000_000) -> Iterator[tuple[list, list[str]]]:
    """(ids, texts) of a two-column input in slices of bounded text; a NULL text is empty."""
    for batch in batches:
        ids, texts, size = [], [], 0
        for i, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(i)
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size > characters:
                yield ids, texts
                ids, texts, size = [], [], 0
        if ids:
            yield ids, texts


def prefix_token_counts(
    docs: DataFrame,
    tokenizer: str,
    budget: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_prefixes: bool = False,
) -> DataFrame:
    """Exact token counts of whole texts, and the longest prefix that fits a token budget.

    Returns ``id_col``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``budget_chars``,
    the characters of the longest prefix of at most ``budget`` tokens. With
    ``keep_prefixes`` a column ``prefix_tokens`` holds the count of every
    prefix (entry n: the first n characters), for ``tokens_of_prefix`` and
    ``longest_prefix``. Special strings inside a text count as one token, as
    the tokenizer takes them. A NULL or empty text has no bytes and no tokens;
    every row gives one row, repeated ids included, and other columns are
    ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = prefix_steps(tokenizer)
        for ids, texts in text_slices(batches):
            totals, fits, kept = [], [], []
            for joined in steps.joined(texts):
                counts = np.cumsum(np.frombuffer(joined, dtype="<i2"), dtype=np.int32)
                total = int(counts[-1]) if len(counts) else 0
                within = len(counts) if total <= budget else int(np.flatnonzero(counts <= budget)[-1:].sum() + (counts <= budget).any())
                totals.append(total)
                fits.append(within)
                kept.append(counts if keep_prefixes else None)
            columns = [pa.array(ids, id_type), pa.array([len(t.encode()) for t in texts], pa.int64())]
            columns += [pa.array(totals, pa.int64()), pa.array(fits, pa.int64())]
            names = [id_col, "n_bytes", "n_tokens", "budget_chars"]
            if keep_prefixes:
                columns.append(pa.array(kept, pa.list_(pa.int32())))
                names.append("prefix_tokens")
            yield pa.RecordBatch.from_arrays(columns, names)

    source = docs.select(id_col, text_col)
    id_type = to_arrow_type(source.schema[0].dataType)
    schema = f"`{id_col}` {source.schema[0].dataType.simpleString()}, n_bytes long, n_tokens long, budget_chars long"
    return source.mapInArrow(count, schema + (", prefix_tokens array<int>" if keep_prefixes else ""))


def tokens_of_prefix(prefix_tokens: str, characters) -> "F.Column":
    """Token count of the first ``characters`` characters, from a stored column of prefix counts."""
    return F.coalesce(F.get(prefix_tokens, F.lit(characters) - 1), F.lit(0))


def longest_prefix(prefix_tokens: str, budget: int) -> "F.Column":
    """Characters of the longest prefix of at most ``budget`` tokens, from stored prefix counts."""
    fits = F.transform(prefix_tokens, lambda n, i: F.when(n <= budget, i + 1).otherwise(0))
    return F.coalesce(F.array_max(fits), F.lit(0))
