"""BPE encoding and decoding as a streaming transducer over whole texts.

A text is read once, block by block.  Each piece (word, digit or run of other
signs) goes through the merge list.  A piece no longer than the list's
lookahead is merged at once.  In a longer one, the transducer keeps only the
last token of every prefix that later symbols can still build on, and emits a
token as soon as all of these prefixes agree on it, so its state doesn't grow
with the piece.  Encodings of recent pieces are kept in a bounded table.

Decoding is a state machine too: it takes ids one by one, keeps the bytes of an
unfinished character, and gives text as soon as it is complete.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from matchup_analytics.llm.text_arrays import slices
from matchup_analytics.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
#: Pieces whose encoding a task remembers; the table is emptied when it is full.
KNOWN_PIECES = 500_000
BLOCK_CHARS = 1 << 16

_WORD_END = "</w>"
# Below this code point the letters and numbers of a split pattern can be listed,
# which lets the faster of the two regular expression modules do the work.
_BEYOND_LATIN = re.compile("[^\0-\u024f]")
_LATIN = {r"\p{L}": "a-zA-ZªµºÀ-ÖØ-öø-ɏ", r"\p{N}": "0-9²³¹¼½¾", r"\s": "\t-\r \x85\xa0"}
_WHITE = re.compile("[\t-\r \x85\xa0  -     　]+")


def _byte_signs() -> dict[int, str]:
    """Byte-level vocabularies write each byte as one printable character."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    signs = {b: chr(b) for b in printable}
    others = (b for b in range(256) if b not in signs)
    return signs | {b: chr(256 + k) for k, b in enumerate(others)}


class Bpe:
    """Encoder and decoder for a vocabulary whose words end in ``</w>``."""

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        self.ids: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.all_ids = self.ids | self.special
        self.decimal = {t: str(i) for t, i in self.all_ids.items()}
        self.tokens = {i: t for t, i in self.all_ids.items()}
        self.ranks = {tuple(pair): k for k, pair in enumerate(spec["model"]["merges"])}
        self.signs = _byte_signs()
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        pattern = split["pattern"]["Regex"]
        self.pieces = regex.compile(pattern)
        for name, members in _LATIN.items():
            pattern = pattern.replace(name, members)
        self.latin_pieces = re.compile(pattern)
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        # No token spans more symbols than this, so later symbols can only join
        # tokens that begin within so many symbols of the end.
        self.lookahead = max(len(self.symbols(a + b)) for a, b in self.ranks)
        self.fits = lru_cache(maxsize=1 << 16)(self._fits)
        self.known: dict[str, str] = {}

    def symbols(self, token: str) -> list[str]:
        if token.endswith(_WORD_END) and len(token) > len(_WORD_END):
            body = token[: -len(_WORD_END)]
            return [*body[:-1], body[-1] + _WORD_END]
        return list(token)

    def merge(self, parts: list[str]) -> list[str]:
        """Joins the pair of lowest rank, leftmost first, until none is left."""
        none = len(self.ranks)
        rank = self.ranks.get
        ranks = [rank(pair, none) for pair in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < none:
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank((parts[at - 1], parts[at]), none)
            if at < len(ranks):
                ranks[at] = rank((parts[at], parts[at + 1]), none)
        return parts

    def _fits(self, left: str, right: str) -> bool:
        """Whether the merge list leaves the boundary between two tokens in place."""
        return self.merge([*self.symbols(left), *self.symbols(right)]) == [left, right]

    def stream(self, symbols: Iterable[str]) -> Iterator[str]:
        """Tokens of a piece of any length, emitted once no later symbol can change them.

        A row of tokens is the encoding of its text if and only if each pair of
        neighbours is.  So the last token of every prefix follows from the last
        tokens of shorter ones.
        """
        recent: list[str] = []  # the last symbols
        ends: dict[int, tuple[int, str]] = {}  # prefix length -> its last token, and where that begins
        emitted = length = 0
        for symbol in symbols:
            recent = [*recent[-self.lookahead + 1 :], symbol]
            length += 1
            for size in range(1, min(len(recent), length - emitted) + 1):
                token, start = "".join(recent[-size:]), length - size
                if token not in self.ids or (start > emitted and start not in ends):
                    continue
                before = ends[start][1] if start > emitted else self._last
                if start == 0 or self.fits(before, token):
                    ends[length] = (start, token)
                    break
            if length - emitted >= 4 * self.lookahead:
                open_ends = range(length - self.lookahead + 1, length + 1)
                paths = [self._path(ends, end, emitted) for end in open_ends if end in ends]
                for same in zip(*paths):
                    if len(set(same)) > 1:
                        break
                    emitted, self._last = same[0]
                    yield self._last
                ends = {k: v for k, v in ends.items() if k > emitted}
        for _, token in self._path(ends, length, emitted):
            yield token

    _last = ""  # the token emitted last

    @staticmethod
    def _path(ends: dict[int, tuple[int, str]], end: int, start: int) -> list[tuple[int, str]]:
        """The tokens between two boundaries, each with its end."""
        path = []
        while end > start:
            before, token = ends[end]
            path.append((end, token))
            end = before
        return path[::-1]

    def tokenize(self, piece: str) -> Iterable[str]:
        """Tokens of one word, digit or run of other signs."""
        symbols = [self.signs[b] for b in piece.encode()]
        symbols[-1] += _WORD_END
        return self.merge(symbols) if len(symbols) <= self.lookahead else self.stream(symbols)

    def split(self, block: str) -> list[str]:
        """Normalised pieces of a block, with special tokens kept as they stand."""
        pieces: list[str] = []
        for part in self.specials.split(block) if "<|" in block else [block]:
            if part in self.special:
                pieces.append(part)
            else:
                # A sigma's lower case must not depend on its place in a word.
                text = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                split = self.pieces if _BEYOND_LATIN.search(text) else self.latin_pieces
                pieces.extend(split.findall(text))
        return pieces

    def blocks(self, text: str) -> Iterator[str]:
        """The text in blocks of about BLOCK_CHARS, cut at white space."""
        start = 0
        while start < len(text):
            gap = _WHITE.search(text, start + BLOCK_CHARS)
            stop = gap.start() if gap else len(text)
            yield text[start:stop]
            start = gap.end() if gap else len(text)

    def _learn(self, pieces: list[str]) -> None:
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        for piece in pieces:
            if piece not in self.known:
                tokens = [piece] if piece in self.special else list(self.tokenize(piece))
                self.known[piece] = " ".join([self.decimal[t] for t in tokens])

    def encode(self, text: str) -> Iterator[str]:
        """Blocks of a text as decimal ids, joined by spaces."""
        for block in self.blocks(text):
            pieces = self.split(block)
            try:
                ids = " ".join(map(self.known.__getitem__, pieces))
            except KeyError:
                self._learn(pieces)
                ids = " ".join(map(self.known.__getitem__, pieces))
            if pieces:
                yield ids

    def decode(self, blocks: Iterable[Iterable[int]]) -> Iterator[str]:
        """Text of a stream of ids, block by block: the vocabulary's tokens joined by spaces."""
        gap = ""
        for ids in blocks:
            if text := " ".join(map(self.tokens.__getitem__, ids)):
                yield gap + text
                gap = " "


_loaded: dict[str, Bpe] = {}


def load(vocabulary: str) -> Bpe:
    """The encoder of a vocabulary file's content, kept for later tasks of the process."""
    key = hashlib.sha256(vocabulary.encode()).hexdigest()
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Bpe(vocabulary)
    return _loaded[key]


def _map_texts(docs: DataFrame, vocabulary_path: str, encode, schema: str) -> DataFrame:
    """Runs ``encode(bpe, texts) -> dict of columns`` over docs; the driver reads the file."""
    with open(vocabulary_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(shared.value)
        for batch in batches:
            for part in slices(batch):
                columns = encode(bpe, (t.as_py() or "" for t in part.column("text")))
                arrays = [part.column("doc_id"), *(pa.array(v, t) for v, t in columns.values())]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", *columns])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, {schema}")


def encode_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """doc_id and ``ids``, the token ids of the whole text; null or blank texts have none."""

    def encode(bpe: Bpe, texts: Iterable[str]) -> dict:
        ids = [[int(i) for block in bpe.encode(t) for i in block.split()] for t in texts]
        return {"ids": (ids, pa.list_(pa.int32()))}

    return _map_texts(docs, vocabulary_path, encode, "ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """doc_id and ``text``, decoded from the column ``ids``; null ids give a null text."""
    with open(vocabulary_path, encoding="utf-8") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(shared.value)
        for batch in batches:
            rows = (ids.as_py() for ids in batch.column("ids"))
            texts = [None if ids is None else "".join(bpe.decode([ids])) for ids in rows]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {id_type}, text string")


def encoding_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Per document: the number of tokens and SHA-256 digests of the ids and of the decoding.

    The vocabulary defines no decoder, so its decoding is the tokens of the ids
    joined by spaces.  A null, empty or blank text has no tokens: the digests
    are those of an empty string.  Repeated rows give repeated results, and
    columns other than doc_id and text are ignored.
    """

    def encode(bpe: Bpe, texts: Iterable[str]) -> dict:
        counts, ids_digests, text_digests = [], [], []
        for text in texts:
            n, ids_hash, text_hash = 0, hashlib.sha256(), hashlib.sha256()

            def emitted() -> Iterator[Iterable[int]]:
                nonlocal n
                for ids in bpe.encode(text):
                    ids_hash.update(((" " if n else "") + ids).encode())
                    n += ids.count(" ") + 1
                    yield map(int, ids.split(" "))

            for piece in bpe.decode(emitted()):
                text_hash.update(piece.encode())
            counts.append(n)
            ids_digests.append(ids_hash.hexdigest())
            text_digests.append(text_hash.hexdigest())
        return {
            "n_tokens": (counts, pa.int64()),
            "ids_sha256": (ids_digests, pa.string()),
            "decoded_sha256": (text_digests, pa.string()),
        }

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return _map_texts(docs, vocabulary_path, encode, schema)


def document_encodings(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encodes every document and decodes it again; see ``encoding_digests``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, data_dir, "documents")
    return encoding_digests(docs, os.path.join(folder, VOCABULARY_FILE))
