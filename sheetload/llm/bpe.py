"""Byte-level BPE in DuckDB, one database per task.

A word starts as one token row for each byte. A recursive query joins
neighbouring rows with the merge table and contracts each word's leftmost
pair of the lowest rank, until no word has a pair left. Decoding joins the
ids with the vocabulary and aggregates their bytes in order.
"""

from __future__ import annotations

import base64
import tempfile
from collections.abc import Iterator, Sequence
from functools import cache, cached_property

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from .pieces import Reused, slices, split_pieces

#: Split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Contracts the leftmost pair of the lowest rank in each word until no word
#: has a pair in the merge table. A token reaches from ``place`` to before
#: ``stop``. ``pick`` holds the pair's rank, its place, the place of its second
#: token and its stop in one number, in that order.
ENCODE_SQL = """
WITH RECURSIVE steps AS (
    SELECT word, place::BIGINT AS place, place::BIGINT + 1 AS stop, token, 0 AS step FROM bytes
    UNION ALL
    SELECT steps.word, place, CASE WHEN place = (pick >> 16) % 256 THEN pick % 256 ELSE stop END,
           CASE WHEN place = (pick >> 16) % 256 THEN (pick >> 24)::INTEGER ELSE token END, step + 1
    FROM steps JOIN (
        SELECT a.word, min((merged::BIGINT << 24) + a.place * 65536 + b.place * 256 + b.stop) AS pick
        FROM steps a JOIN steps b ON b.word = a.word AND b.place = a.stop JOIN merges ON first = a.token AND second = b.token
        GROUP BY a.word
    ) picks ON picks.word = steps.word
    WHERE place <> (pick >> 8) % 256
)
SELECT word, token
FROM (SELECT *, max(step) OVER (PARTITION BY word) AS last FROM steps)
WHERE step = last
ORDER BY word, place
"""
#: Words of more than ``LONG_WORD`` bytes are first cut where no token can lie.
#: The same for a part that is still longer, in fewer steps. Where a
#: contraction cannot give rise to a pair of lower rank (``calm``), all places
#: of the pair go at once, which ends the same; of a token beside itself, every
#: other place of the first run.
LONG_WORD = 100
ENCODE_LONG_SQL = """
WITH RECURSIVE steps AS (
    SELECT word, place, token, 0 AS step FROM bytes
    UNION ALL
    SELECT word, place, CASE WHEN hit THEN merged ELSE token END, step + 1
    FROM (
        SELECT *, coalesce(lag(hit) OVER (PARTITION BY word ORDER BY place), false) AS taken
        FROM (
            SELECT *, merged = best AND (seat = first_seat OR calm AND (
                token <> next OR (seat - first_seat) % 2 = 0 AND found = seat - first_seat + 1)) AS hit
            FROM (
                SELECT *, min(seat) FILTER (merged = best) OVER (PARTITION BY word) AS first_seat,
                       count(*) FILTER (merged = best) OVER (PARTITION BY word ORDER BY place ROWS UNBOUNDED PRECEDING) AS found
                FROM (
                    SELECT pairs.*, merged, calm, min(merged) OVER (PARTITION BY word) AS best
                    FROM (
                        SELECT *, lead(token) OVER same_word AS next, row_number() OVER same_word AS seat
                        FROM steps WINDOW same_word AS (PARTITION BY word ORDER BY place)
                    ) pairs
                    LEFT JOIN merges ON merges.first = token AND merges.second = next
                )
                WHERE best IS NOT NULL
            )
        )
    )
    WHERE NOT taken
)
SELECT word, token
FROM (SELECT *, max(step) OVER (PARTITION BY word) AS last FROM steps)
WHERE step = last
ORDER BY word, place
"""
DECODE_SQL = """
SELECT text, string_agg(characters, '' ORDER BY place) AS characters
FROM ids JOIN vocabulary USING (token) GROUP BY text ORDER BY text
"""
#: Words contracted by one query, and pieces and words whose ids a task keeps for reuse.
WORDS_AT_ONCE, REUSED_PIECES, REUSED_WORDS = 20_000, 200_000, 600_000


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}


def merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """``(first, second, merged, calm)`` for each two tokens that join to a token."""
    rows = [(ranks[token[:i]], ranks[token[i:]], rank) for token, rank in ranks.items()
            for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
    first, second, merged = np.array(rows, np.int32).reshape(-1, 3).T
    restless = np.union1d(first[merged < first], second[merged < second])
    return pa.table({"first": first, "second": second, "merged": merged, "calm": ~np.isin(merged, restless)})


class Codec:
    """Encodes and decodes with the vocabulary of one rank file."""

    def __init__(self, rank_file: bytes) -> None:
        self.ranks = read_ranks(rank_file)
        self.byte_ids = np.array([self.ranks[bytes([i])] for i in range(256)], np.int32)
        self.split = regex.compile(PATTERN).findall
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB", "temp_directory": tempfile.gettempdir()})
        merges = merge_table(self.ranks)
        vocabulary = pa.table({"token": pa.array(self.ranks.values(), pa.int32()),
                               "characters": [t.decode("latin-1") for t in self.ranks]})
        for name, table in (("merges", merges), ("vocabulary", vocabulary)):
            self.db.register("loaded", table)
            self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM loaded")
            self.db.unregister("loaded")
        self.pieces = Reused(self._encode_pieces, REUSED_PIECES)
        self.words = Reused(lambda words: [ids.tobytes() for ids in self.contract(words)], REUSED_WORDS)

    @cached_property
    def beginnings(self) -> set[bytes]:
        """What tokens of two and more bytes begin with, themselves included."""
        return {token[:i] for token in self.ranks for i in range(2, len(token) + 1)}

    def cut(self, word: bytes) -> list[bytes]:
        """Parts of ``word`` that no contraction can join, as no token of the vocabulary lies across their edges."""
        parts, start, reach = [], 0, 0
        for i in range(len(word)):
            if i >= reach and i:
                parts.append(word[start:i])
                start = i
            end = i + 2
            while end <= len(word) and (piece := word[i:end]) in self.beginnings:
                if end > reach and piece in self.ranks:
                    reach = end
                end += 1
        return [*parts, word[start:]]

    def contract(self, words: Sequence[bytes]) -> list[np.ndarray]:
        """Ids of each word; no word may be empty."""
        found: list[np.ndarray] = []
        short = [w for w in words if len(w) <= LONG_WORD]
        if len(short) < len(words):
            cut = {w: self.cut(w) for w in words if len(w) > LONG_WORD}
            parts = {part for own in cut.values() for part in own}
            short = list({*short, *(part for part in parts if len(part) <= LONG_WORD)})
            ids = dict(zip(short, self.contract(short)))
            for part in parts:
                if len(part) > LONG_WORD:
                    sewn = self._sewn(part)
                    ids[part] = self._contract([part], ENCODE_LONG_SQL)[0] if sewn is None else sewn
            return [np.concatenate([ids[part] for part in cut.get(w, [w])]) for w in words]
        for at in range(0, len(words), WORDS_AT_ONCE):
            found += self._contract(words[at: at + WORDS_AT_ONCE], ENCODE_SQL)
        return found

    @cached_property
    def tokens(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()}

    def _sewn(self, word: bytes) -> np.ndarray | None:
        """Ids of a long word from pieces of it, or None if they can't be told so.

        Tokens in a row are a word's encoding if any two neighbours are the
        encoding of their own bytes. That holds inside a piece. Around each
        seam, some tokens of both sides are encoded once more together, until
        they fit their neighbours.
        """
        edges = np.linspace(0, len(word), len(word) // LONG_WORD + 2).astype(int).tolist()
        rows = [ids.tolist() for ids in self.contract([word[a:b] for a, b in zip(edges, edges[1:])])]
        sewn: dict[int, tuple[int, list[int]]] = {}
        for reach in (3, 6, 12):
            seams = [i for i in range(1, len(rows)) if i not in sewn]
            if any(len(rows[i]) <= 2 * reach for seam in seams for i in (seam - 1, seam)):
                return None
            again = [b"".join(map(self.tokens.__getitem__, rows[i - 1][-reach:] + rows[i][:reach])) for i in seams]
            if max(map(len, again), default=0) > LONG_WORD:
                return None
            found = dict(zip(seams, (ids.tolist() for ids in self.contract(again))))
            pairs = [pair for i, ids in found.items() for pair in ((rows[i - 1][-reach - 1], ids[0]), (ids[-1], rows[i][reach]))]
            whole = self.contract([self.tokens[a] + self.tokens[b] for a, b in pairs])
            fits = [ids.tolist() == [*pair] for pair, ids in zip(pairs, whole)]
            sewn |= {i: (reach, ids) for (i, ids), left, right in zip(found.items(), fits[::2], fits[1::2]) if left and right}
            if len(sewn) == len(rows) - 1:
                ends = {0: (0, []), **sewn, len(rows): (0, [])}
                parts = [ends[i][1] + row[ends[i][0]: len(row) - ends[i + 1][0]] for i, row in enumerate(rows)]
                return np.array([token for part in parts for token in part], np.int32)
        return None

    def _contract(self, part: Sequence[bytes], query: str) -> list[np.ndarray]:
        sizes = np.array([len(w) for w in part])
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.db.register("bytes", pa.table({
            "word": np.repeat(np.arange(len(part), dtype=np.int32), sizes), "place": place.astype(np.int32),
            "token": self.byte_ids[np.frombuffer(b"".join(part), np.uint8)]}))
        rows = self.db.execute(query).fetchnumpy()
        self.db.unregister("bytes")
        return np.split(np.asarray(rows["token"], np.int32), np.flatnonzero(np.diff(rows["word"])) + 1)

    def _encode_pieces(self, pieces: Sequence[str]) -> list[bytes]:
        words = [[w.encode("utf-8", "replace") for w in self.split(piece)] for piece in pieces]
        whole = {w: np.int32(self.ranks[w]).tobytes() for piece in words for w in piece if w in self.ranks}
        ids = self.words.results({w for piece in words for w in piece} - whole.keys())
        return [b"".join([whole.get(w) or ids[w] for w in piece]) for piece in words]

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        pieces = [split_pieces(text) for text in texts]
        ids = self.pieces.results({piece for text in pieces for piece in text})
        return [np.frombuffer(b"".join(map(ids.__getitem__, text)), np.int32) for text in pieces]

    def decode(self, ids: Sequence[np.ndarray]) -> list[bytes]:
        sizes = np.array([len(x) for x in ids], np.int64)
        self.db.register("ids", pa.table({
            "text": np.repeat(np.arange(len(ids), dtype=np.int32), sizes), "place": np.arange(sizes.sum(), dtype=np.int32),
            "token": np.concatenate([np.zeros(0, np.int32), *ids])}))
        rows = self.db.execute(DECODE_SQL).fetchall()
        self.db.unregister("ids")
        texts = [b""] * len(ids)
        for i, characters in rows:
            texts[i] = characters.encode("latin-1")
        return texts


@cache
def codec(rank_file: bytes) -> Codec:
    return Codec(rank_file)


def encode_documents(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """``(doc_id, ids, decoded)`` for every row of ``docs(doc_id, text)``.

    ``ids`` are the tokens of the whole text without special tokens,
    ``decoded`` the bytes that they decode to. A null text counts as empty
    and has no ids. Repeated rows are kept; further columns are ignored.
    ``rank_file`` is the content of a rank file; its size is that of the
    vocabulary, and it goes to every task.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("decoded", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(rank_file)
        for batch in batches:
            for part in slices(batch, 1, 1_000_000):
                ids = own.encode([x or "" for x in part.column(1).to_pylist()])
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))
                yield pa.RecordBatch.from_arrays([part.column(0), lists, pa.array(own.decode(ids), pa.binary())], schema=schema)

    return docs.select(docs.doc_id.cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")
