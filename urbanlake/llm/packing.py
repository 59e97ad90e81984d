"""Concatenate and cut: documents become fixed windows of one long row of tokens.

The documents are tokenized once, in parallel, and saved with each one's place within its
part of the input. The totals of the parts give every part its start in the whole row, so a
document's first window, and the places where it is cut, follow by arithmetic. A document that
crosses the end of a window gives one record on each side of the cut. Only the last window of
the whole corpus can need padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlake.llm.common import PART, PART_FIELDS, part_starts, running, saved, with_part
from urbanlake.sources.tables import read_table

MAX_CACHED_WORDS = 600_000
CLOSING_MARKS = ".,!?|;:#$%&*)"


def byte_letters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies: printable ones for themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordIds(dict):
    """Token ids (little-endian, 4 bytes each) of a piece of text between blanks, filled on demand.

    It serves byte-level tokenizers in lower case that drop white space and keep runs of letters whole,
    for which the ids of a text are those of its pieces. Words in lower case and without closing marks are
    kept too, as most new pieces are known words in another dress; they go straight to the vocabulary's
    merges. The memory is bounded: a full cache starts again. With ``plain`` the names of special tokens
    in a text are ordinary text, else they give those tokens.
    """

    def __init__(self, path: str, plain: bool = False):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.merges = self.tokenizer.model
        self.letters = byte_letters()

    def encode(self, piece: str) -> bytes:
        return np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()

    def encode_word(self, word: str) -> bytes:
        """The ids of a normalised word of letters in lower case."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.letters)
        return b"".join([token.id.to_bytes(4, "little") for token in self.merges.tokenize(word)])

    def __missing__(self, piece: str) -> bytes:
        if len(piece) > 60:
            return self.encode(piece)
        if len(self) > MAX_CACHED_WORDS:
            self.clear()
        word = piece.rstrip(CLOSING_MARKS)
        if word.isalpha() and "Σ" not in word and is_normalized("NFC", word):
            plain = word.lower()
            if plain == piece:
                ids = self.encode_word(piece)
            else:
                ids = self[plain] if plain.isalpha() else self.encode(word)
                if len(word) < len(piece):
                    ids += self[piece[len(word) :]]
        else:
            ids = self.encode(piece)
        self[piece] = ids
        return ids


_words: dict[tuple[str, bool], WordIds] = {}


def word_ids(path: str, plain: bool = False) -> WordIds:
    """The cache of this Python process, which serves all of its tasks."""
    if (path, plain) not in _words:
        _words[path, plain] = WordIds(path, plain)
    return _words[path, plain]


def encoded(
    batches: Iterable[pa.RecordBatch], path: str, end_id: int, plain: bool = False
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` by ``ids``, closed by ``end_id``, and add their number as ``doc_tokens``."""
    ids_of, end = word_ids(path, plain).__getitem__, np.array([end_id], "<u4").tobytes()
    for batch in batches:
        at = batch.schema.get_field_index("text")
        ids = [
            b"".join(map(ids_of, (text or "").replace("\n", " ").split(" "))) + end
            for text in batch.column(at).to_pylist()
        ]
        counts = pa.array([len(x) // 4 for x in ids], pa.int64())
        kept = [i for i in range(batch.num_columns) if i != at]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(i) for i in kept), pa.array(ids, pa.binary()), counts],
            [*(batch.schema.names[i] for i in kept), "ids", "doc_tokens"],
        )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, window: int = 4096, end_id: int = 2, plain: bool = False
) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text) into sequences of ``window`` tokens.

    Documents follow each other in the order of their files and rows, each closed by ``end_id``.
    Returns a row for each piece: doc_id, start (tokens of the document before the piece), length,
    ids (binary, 4 bytes a token, little-endian), doc_tokens, sequence_id and offset (its place in
    the sequence). A null text is an empty one and still gives its closing id; repeated rows are
    packed as often as they occur; other columns are ignored; no documents give no rows. With ``plain``
    the names of special tokens in a text are ordinary text.
    """
    tokens = saved(
        with_part(docs.select("doc_id", "text")).mapInArrow(
            lambda batches: running(encoded(batches, tokenizer_path, end_id, plain), "doc_tokens"),
            f"doc_id long, {PART_FIELDS}, ids binary, doc_tokens long, before long",
        ),
        "tokens",
        codec="zstd",
    )
    first = F.col("part_start") + F.col("before")
    last = first + F.col("doc_tokens") - 1
    windows = F.sequence(F.floor(first / window), F.floor(last / window))

    def piece(w):
        start = F.greatest(w * window - first, F.lit(0))
        end = F.least((w + 1) * window - first, F.col("doc_tokens"))
        return F.struct(
            start.alias("start"),
            (end - start).alias("length"),
            F.substring(F.col("ids"), (start * 4 + 1).cast("int"), ((end - start) * 4).cast("int")).alias("ids"),
            F.col("doc_tokens"),
            w.alias("sequence_id"),
            (first + start - w * window).alias("offset"),
        )

    return (
        tokens.join(part_starts(tokens, "doc_tokens"), PART)
        .select("doc_id", F.explode(F.transform(windows, piece)).alias("piece"))
        .select("doc_id", "piece.*")
    )


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """The tokenizer for training texts, from the folder TOKENIZER_DIR unless another is given."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document in sequences of 4096 tokens, with a checksum in place of its ids."""
    docs = read_table(spark, tables_dir, "documents")
    return pack_documents(docs, tokenizer_file(tokenizer_dir)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
