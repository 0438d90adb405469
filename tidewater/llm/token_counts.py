"""Exact token counts of every prefix of a text under a byte-level BPE vocabulary.

A byte-pair encoding of a string ends in exactly one token, and what stands
before that token is encoded as if it stood alone.  So the count of a prefix is
the count of a shorter prefix plus one: dynamic programming fills in all prefixes
of a piece from left to right, without encoding any of them.  A candidate last
token is right when it stays apart from the token before it, which the order of
the vocabulary's merges tells.

The tokenizer cuts texts into pieces (words with their space, numbers, signs)
before merging, so counts add up over pieces, and a worker keeps those of pieces
that it has seen.  Truncation to a budget is then a look-up, not a new encoding.
"""

from __future__ import annotations

import itertools
import json
import os
import re

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.store import read_table

KEPT_PIECES = 1_000_000    # pieces whose counts a worker remembers at a time
LONG_TEXT = 1 << 20      # longer texts are cut into pieces a part at a time

# How byte-level vocabularies cut a text; white space is spelled out because
# regular-expression libraries disagree about control characters.
_SPACE = r"\t-\r \x85\xa0  -     　"
_PIECE = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + _SPACE + r"\p{L}\p{N}]+"
    r"|[" + _SPACE + r"]+(?![^" + _SPACE + r"])|[" + _SPACE + r"]+")

# The same for texts of common Latin characters only, where the faster standard
# module agrees on what a letter and a digit is.
_LATIN_TEXT = re.compile(r"[\t-\r -~À-ÖØ-öø-ɏ]*")
_LATIN_PIECE = re.compile(r" ?[^\W\d_]+|'s|'t|'re|'ve|'m|'ll|'d| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, all other bytes for the
    code points from 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (byte for byte in range(256) if byte not in printable)
    return {byte: byte for byte in printable} | {byte: 256 + i for i, byte in enumerate(others)}


_LETTERS = _byte_letters()


class PrefixCounter(dict):
    """Token counts of pieces, worked out when first asked for.

    ``definition`` is the text of a tokenizers JSON file with byte-level BPE.
    """

    def __init__(self, definition: str):
        super().__init__()
        described = json.loads(definition)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m)
                  for m in described["model"]["merges"]]
        self._rank = {pair: rank for rank, pair in enumerate(merges)}
        # For every token the rank of the merge that makes it, and its two parts.
        self._made = dict.fromkeys(described["model"]["vocab"], (-1, "", ""))
        for rank, (left, right) in reversed(list(enumerate(merges))):
            self._made[left + right] = rank, left, right
        self._finder = ahocorasick.Automaton()    # all tokens that end at each place
        for token in self._made:
            self._finder.add_word(token, token)
        self._finder.make_automaton()
        self._apart: dict[tuple[str, str], bool] = {}
        special = [t["content"] for t in described["added_tokens"]]
        self._special = special and regex.compile("|".join(
            map(regex.escape, sorted(special, key=len, reverse=True))))

    def __missing__(self, piece: str) -> int:
        if len(self) >= KEPT_PIECES:
            self.clear()
        self[piece] = count = self.piece_prefixes(piece)[-1]
        return count

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether no merge joins two tokens across their border.

        Merges are undone from the latest back.  Before each one, the parts at the
        border must not have a merge of their own that comes first; of equal
        merges the left one comes first.
        """
        before = len(self._rank)
        while True:
            joined = self._rank.get((left, right))
            if joined is not None and joined < before:
                return False
            (made_left, _, left_end), (made_right, right_start, _) = (
                self._made[left], self._made[right])
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                before, left = made_left, left_end
            else:
                before, right = made_right + 1, right_start

    def piece_prefixes(self, piece: str) -> list[int]:
        """Token counts after 0, 1, 2 ... bytes of a piece."""
        word = piece.encode("utf-8", "surrogatepass").decode("latin-1").translate(_LETTERS)
        counts, last = [0], [""]
        apart = self._apart
        for end, token in self._finder.iter(word):
            if end < len(counts) - 1:
                continue    # this prefix already has its last token
            start = end + 1 - len(token)
            pair = last[start], token
            if start and pair not in apart:
                if len(apart) >= KEPT_PIECES:
                    apart.clear()
                apart[pair] = self._stay_apart(*pair)
            if not start or apart[pair]:
                counts.append(counts[start] + 1)
                last.append(token)
        return counts

    def _parts(self, text: str):
        """The text's pieces in lists; a special token comes alone in a tuple."""
        at = 0
        for found in self._special.finditer(text) if self._special else ():
            yield from self._pieces(text[at:found.start()])
            yield (found[0],)
            at = found.end()
        yield from self._pieces(text[at:] if at else text)

    @staticmethod
    def _pieces(text: str):
        pattern = _LATIN_PIECE if _LATIN_TEXT.fullmatch(text) else _PIECE
        if len(text) < LONG_TEXT:
            yield pattern.findall(text)
            return
        pieces = (found[0] for found in pattern.finditer(text))
        while part := list(itertools.islice(pieces, LONG_TEXT)):
            yield part

    def count(self, text: str) -> int:
        """Tokens of the whole text."""
        return sum(1 if isinstance(part, tuple) else sum(map(self.__getitem__, part))
                   for part in self._parts(text))

    def fitting_bytes(self, text: str, budget: int) -> int:
        """Bytes of the longest prefix, in whole characters, of at most ``budget`` tokens."""
        used = size = 0
        for part in self._parts(text):
            for piece in part:
                width = len(piece.encode("utf-8"))
                special = isinstance(part, tuple)
                count = 1 if special else self[piece]
                if used + count > budget:
                    if special:
                        return size
                    counts = self.piece_prefixes(piece)
                    ends = itertools.accumulate(len(c.encode("utf-8")) for c in piece)
                    return size + max((end for end in ends if used + counts[end] <= budget),
                                      default=0)
                used, size = used + count, size + width
        return size

    def prefix_counts(self, text: str) -> list[int]:
        """Token counts after 0, 1, 2 ... characters, special tokens in one step."""
        found = [0]
        for part in self._parts(text):
            for piece in part:
                if isinstance(part, tuple):
                    found += [found[-1]] * (len(piece) - 1) + [found[-1] + 1]
                    continue
                counts, before = self.piece_prefixes(piece), found[-1]
                ends = itertools.accumulate(len(c.encode("utf-8")) for c in piece)
                found += [before + counts[end] for end in ends]
        return found


def _count(definition: str, budget: int, prefixes: bool):
    def run(batches):
        counter = PrefixCounter(definition)
        for batch in batches:
            sizes, counts, fitting, stored = [], [], [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                count = counter.count(text)
                size = len(text.encode("utf-8"))
                sizes.append(size)
                counts.append(count)
                fitting.append(counter.fitting_bytes(text, budget) if count > budget else size)
                if prefixes:
                    stored.append(counter.prefix_counts(text))
            columns = {"doc_id": batch.column("doc_id"), "n_bytes": pa.array(sizes, pa.int64()),
                       "n_tokens": pa.array(counts, pa.int64()),
                       "fitting_bytes": pa.array(fitting, pa.int64())}
            if prefixes:
                columns["prefix_tokens"] = pa.array(stored, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)
    return run


def count_tokens(docs: DataFrame, tokenizer_file: str, budget: int = 512,
                 prefixes: bool = False) -> DataFrame:
    """Count the tokens of every whole text: doc_id, n_bytes, n_tokens, fitting_bytes.

    ``tokenizer_file`` is a tokenizers JSON file with byte-level BPE, read once by
    the calling program.  No tokens are added at the ends; the vocabulary's special
    tokens count as one where a text spells them out.  ``fitting_bytes`` is the
    length of the longest prefix, in whole characters, that has at most ``budget``
    tokens.  With ``prefixes`` the column prefix_tokens holds the count after each
    character, starting with 0 for the empty prefix
    (inside a special token, the count before it).  A null text is empty.
    Columns of ``docs`` other than doc_id and text are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    schema = (f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes long, n_tokens long, "
              "fitting_bytes long" + ", prefix_tokens array<int>" * prefixes)
    return docs.select("doc_id", "text").mapInArrow(_count(definition, budget, prefixes), schema)


def document_tokens(spark: SparkSession, data_dir: str, limit: int = 512,
                    tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of ``documents``; the tokenizer folder defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counted = count_tokens(read_table(spark, data_dir, "documents"),
                           os.path.join(folder, "byte_bpe_50k.json"), limit)
    return counted.selectExpr("doc_id", "n_bytes", "n_tokens", f"n_tokens > {limit} AS over_limit",
                              "fitting_bytes")
