"""Byte-level BPE encoding and decoding with the merges done as recursive SQL.

Every task runs DuckDB over its own rows. A text is split by the vocabulary's
pattern; the pieces a task has not met yet become rows (word, position,
token), which join the merge table until no neighbouring pair of any word can
merge. Decoding joins the ids with the vocabulary and puts the bytes of each
text together in order.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.llm.text_arrays import groups, kept
from countylens.session import table_path

# How the rank files' vocabularies split a text into pieces that merge separately.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

# Texts of characters below this code point are split alike by every Unicode version.
STABLE_BELOW = "԰"

KEPT_WORDS = 400_000
BYTES_PER_QUERY = 80_000
TOKENS_PER_QUERY = 150_000
LONG_PIECE = 64
TEXT_BYTES = 1 << 20
ROWS_AT_A_TIME = 1000

# Short pieces: contract the leftmost pair of the least rank of each word, one a step.
# A token's place is one number: its word, then its first byte; a pair is one number too.
MERGE_SHORT = """
with recursive state as (
  select 0 as step, (word::bigint << 16) | pos as first, ((word::bigint << 16) | pos) + 1 as stop, token
  from pieces
  union all
  select s.step + 1, s.first, if(s.first = b.first, b.stop, s.stop), if(s.first = b.first, b.merged, s.token)
  from state s join (
    select l.first >> 16 as word, min(m.merged | (l.first & 65535)) as least,
           (word << 16) | (least & 65535) as first, (least >> 32)::int as merged,
           arg_min(r.first, m.merged | (l.first & 65535)) as gone,
           arg_min(r.stop, m.merged | (l.first & 65535)) as stop
    from state l join state r on l.stop = r.first
    join pairs m on m.pair = ((l.token::bigint << 32) | r.token)
    group by l.first >> 16) b on s.first >> 16 = b.word and s.first <> b.gone)
select (s.first >> 16)::int as word, s.token from state s
join (select first >> 16 as word, max(step) as step from state group by first >> 16) d
  on d.word = s.first >> 16 and d.step = s.step
order by s.first
"""

# Long pieces: contract all pairs of the least rank at once, every second one
# where they overlap. A vocabulary's merges only ever lead to higher ranks, so
# the outcome is the same as one at a time, in far fewer steps.
MERGE_LONG = """
with recursive state as (
  select 0 as step, word, pos as first, token from pieces
  union all
  select step + 1, word, first, if(take, merged, token) from (
    select *, coalesce(lag(take) over (partition by word order by first), false) as gone from (
      select *, hit and (row_number() over (partition by word, hit, run order by first)) % 2 = 1
        as take from (
        select *, nth - sum(hit::int) over (partition by word order by first) as run from (
          select p.*, m.merged, min(m.merged) over (partition by p.word) as least,
                 coalesce(m.merged = least, false) as hit
          from (select *, lead(token) over (partition by word order by first) as next,
                       row_number() over (partition by word order by first) as nth from state) p
          left join merges m on m.l = p.token and m.r = p.next)
        where least is not null)))
  where not gone)
select word, token from state
semi join (select word, max(step) as step from state group by word) using (word, step)
order by word, first
"""

DECODE = """
select row, unhex(string_agg(hex, '')) as bytes from (
  select t.row, v.hex from tokens t join vocabulary v on v.id = t.id order by t.pos)
group by row
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a ``.tiktoken`` file: base64 bytes and rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=1)
def letters_and_numbers() -> tuple[str, str]:
    """All letters and all digits as the tiktoken library's Unicode tables have them."""
    import tiktoken

    everything = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    one_byte = {bytes([b]): b for b in range(256)}
    found = []
    for kind in (r"\p{L}", r"\p{N}"):
        plain = tiktoken.Encoding("bytes", pat_str=kind, mergeable_ranks=one_byte, special_tokens={})
        found.append(bytes(plain.encode_ordinary(everything)).decode())
    return found[0], found[1]


@lru_cache(maxsize=1)
def _splitters():
    """The split pattern, and the same with the letters and digits spelled out."""
    import regex

    def ranges(characters: str) -> str:
        codes = np.array([ord(c) for c in characters])
        breaks = np.flatnonzero(np.diff(codes) != 1)
        firsts, lasts = codes[np.r_[0, breaks + 1]], codes[np.r_[breaks, len(codes) - 1]]
        return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(firsts, lasts))

    letters, numbers = map(ranges, letters_and_numbers())
    exact = (SPLIT_PATTERN.replace(r"[^\s\p{L}\p{N}]", rf"[^\s{letters}{numbers}]")
             .replace(r"\p{L}", f"[{letters}]").replace(r"\p{N}", f"[{numbers}]"))
    return regex.compile(SPLIT_PATTERN), regex.compile(exact)


def split(text: str) -> list[str]:
    """The pieces of a text, which together are the whole text."""
    usual, exact = _splitters() if max(text, default="") >= STABLE_BELOW else (_usual(), None)
    return (exact or usual).findall(text)


@lru_cache(maxsize=1)
def _usual():
    import regex

    return regex.compile(SPLIT_PATTERN)


def blank_words(text: str) -> list[str]:
    """A text cut before each blank. A word stands for itself after a blank, the
    first one, which has none before it, is marked by a blank at its end."""
    first, *rest = text.split(" ")
    return [first + " ", *rest]


def _runs(values: np.ndarray, firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` that begin at ``firsts``, one after another."""
    return values[np.repeat(firsts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


class WordEncoder:
    """Token ids of words, kept from one batch of texts to the next in one worker."""

    def __init__(self, path: str):
        import duckdb

        ranks = read_ranks(path)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [(ranks[token[:k]], ranks[token[k:]], rank) for token, rank in ranks.items()
                 for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks]
        left, right, merged = np.array(pairs, np.int32).reshape(-1, 3).T
        # One thread: the decoded tokens are then aggregated in the order they are sorted in.
        self.sql = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        self._table("merges", l=left, r=right, merged=merged)
        self._table("pairs", pair=left.astype(np.int64) << 32 | right, merged=merged.astype(np.int64) << 32)
        self._table("vocabulary", id=np.array(list(ranks.values()), np.int32),
                    hex=[token.hex() for token in ranks])
        self.places: dict[str, int] = {}
        self.odd: set[str] = set()
        self.firsts = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _table(self, name: str, **columns) -> None:
        self.sql.register("given", pa.table(columns))
        self.sql.execute(f"create or replace table {name} as from given")
        self.sql.unregister("given")

    def forget(self) -> None:
        """Let go of the words learned last; the frequent ones are among the first."""
        while len(self.places) > KEPT_WORDS:
            self.places.popitem()
        self.firsts = self.firsts[:KEPT_WORDS + 1]
        self.ids = self.ids[:self.firsts[-1]]

    def learn(self, words: set[str]) -> None:
        """Encode words that are not known yet, in queries of bounded size."""
        plain = [w for w in words if w and not w[-1].isspace() and not w[0].isspace()]
        others = words.difference(plain)
        self.odd.update(w for w in others if w != " " and w.strip() != w.removesuffix(" "))
        for part in groups(sorted(plain, key=len), BYTES_PER_QUERY):
            # With a blank before each, these words are split alike alone and in a row.
            joined = " " + " ".join(part)
            self._learn(part, np.cumsum([len(w) + 1 for w in part]), split(joined))
        for part in groups(sorted(others, key=len), BYTES_PER_QUERY):
            pieces = [split(w[:-1] if w.endswith(" ") else " " + w) for w in part]
            self._learn(part, np.cumsum([sum(map(len, p)) for p in pieces]), [x for p in pieces for x in p])

    def _learn(self, words: list[str], ends: np.ndarray, pieces: list[str]) -> None:
        """Keep the tokens of words whose pieces follow each other; ``ends`` are in characters."""
        at = {piece: k for k, piece in enumerate(dict.fromkeys(pieces))}
        sizes, ids = self._merge([piece.encode() for piece in at])
        order = np.fromiter(map(at.__getitem__, pieces), np.int64, len(pieces))
        upto = np.searchsorted(np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces))), ends, "right")
        self.ids = np.append(self.ids, _runs(ids, (np.cumsum(sizes) - sizes)[order], sizes[order]))
        self.firsts = np.append(self.firsts, self.firsts[-1] + np.r_[0, np.cumsum(sizes[order])][upto])
        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words))))

    def _merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The number of tokens of each piece, and all tokens in order."""
        if not pieces:
            return np.zeros(0, np.int64), np.zeros(0, np.int32)
        sizes = np.array([len(p) for p in pieces])
        firsts = np.cumsum(sizes) - sizes
        word = np.repeat(np.arange(len(pieces), dtype=np.int32), sizes)
        self.sql.register("pieces", pa.table({
            "word": word, "pos": np.arange(len(word), dtype=np.int64) - firsts[word],
            "token": self.single[np.frombuffer(b"".join(pieces), np.uint8)]}))
        found = self.sql.execute(
            MERGE_SHORT if sizes.max() <= LONG_PIECE else MERGE_LONG).fetchnumpy()
        return np.bincount(found["word"], minlength=len(pieces)), found["token"].astype(np.int32)

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        for part in groups(texts, TEXT_BYTES):
            self.forget()
            rows = [blank_words(text or "") for text in part]
            self.learn(set().union(*rows).difference(self.places))
            # Next to other white space a blank is part of a longer piece: split those texts exactly.
            again = [k for k, row in enumerate(rows) if not self.odd.isdisjoint(row)]
            for k in again:
                rows[k] = [p[1:] if p[0] == " " and not p.isspace() else p + " " for p in split(part[k])]
            self.learn(set().union(*(rows[k] for k in again)).difference(self.places))
            for row in rows:
                places = np.fromiter(map(self.places.__getitem__, row), np.int64, len(row))
                firsts = self.firsts[places]
                yield _runs(self.ids, firsts, self.firsts[places + 1] - firsts).astype("<u4").tobytes()

    def decode(self, rows: list[bytes | None]) -> Iterator[bytes]:
        """The bytes that each row's ids stand for."""
        for part in groups(rows, 4 * TOKENS_PER_QUERY):
            ids = [np.frombuffer(row or b"", "<u4") for row in part]
            flat = np.concatenate(ids).astype(np.int32)
            self.sql.register("tokens", pa.table({
                "row": np.repeat(np.arange(len(ids)), [len(x) for x in ids]),
                "pos": np.arange(len(flat)), "id": flat}))
            found = dict(self.sql.execute(DECODE).fetchall())
            yield from (found.get(k, b"") for k in range(len(ids)))


def short_columns(columns: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """The same rows in shorter columns, so that a task holds few texts with their ids and copies at a time."""
    for column in columns:
        for first in range(0, len(column), ROWS_AT_A_TIME):
            yield column.slice(first, ROWS_AT_A_TIME)


def encode(text: Column, path: str) -> Column:
    """Token ids of each whole text by the ranks in ``path``, without special tokens.

    The result is binary: the ids as little-endian unsigned 32-bit integers.
    Null and empty texts have no tokens.
    """

    @F.arrow_udf("binary")
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in short_columns(columns):
            yield pa.array(kept(WordEncoder, path).encode(column.to_pylist()), pa.binary())

    return run(text)


def decode(ids: Column, path: str) -> Column:
    """The UTF-8 bytes of texts from the ids that :func:`encode` gives; null is no ids."""

    @F.arrow_udf("binary")
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in short_columns(columns):
            yield pa.array(kept(WordEncoder, path).decode(column.to_pylist()), pa.binary())

    return run(ids)


def encode_and_decode(text: Column, path: str) -> Column:
    """Struct of ``token_ids`` as :func:`encode` gives them and ``decoded``, the bytes they stand for.

    One Python worker does both, so only one vocabulary is held for each task.
    """

    @F.arrow_udf("token_ids binary, decoded binary")
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in short_columns(columns):
            ids = list(kept(WordEncoder, path).encode(column.to_pylist()))
            yield pa.StructArray.from_arrays(
                [pa.array(ids, pa.binary()), pa.array(kept(WordEncoder, path).decode(ids), pa.binary())],
                ["token_ids", "decoded"])

    return run(text)


def token_digests(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the bytes decoded from them."""
    coded = docs.select("doc_id", encode_and_decode(F.col("text"), ranks_file).alias("coded"))
    return coded.select(
        "doc_id", (F.octet_length("coded.token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.token_ids", 256).alias("ids_sha256"), F.sha2("coded.decoded", 256).alias("decoded_sha256"))


def document_token_ids(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document, decode its ids, and report both as digests."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return token_digests(spark.read.parquet(table_path(root, "documents")),
                         os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
