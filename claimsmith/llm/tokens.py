"""Token ids and counts with a byte-level BPE vocabulary, tokenizing each distinct word once.

Such a tokenizer first splits a text, and no piece it merges reaches from one
word into the white space after it.  A text's tokens are therefore those of its
segments, a segment being a word with the white space before it.  Segments that
are a vocabulary string known to encode as itself count as one token at once;
the other distinct segments of a chunk are merged in a single call.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimsmith.llm import words

#: Text tokenized at once.  Larger chunks share more words, but a worker then keeps hundreds of megabytes.
CHUNK_BYTES = 1 << 20
#: Longer segments, such as runs of a million blanks, are more than the merging library's splitter can go back over.
LONG_SEGMENT = 100_000
#: How byte-level BPE vocabularies of this family split a text before merging.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: UTF-8 of white space beyond ASCII; it can join the white space of two segments.
_WIDE_SPACE = rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80"


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as letters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class SegmentTokenizer:
    """Tokenizes whole columns with the vocabulary of a ``tokenizers`` file."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        letters = _byte_of_letter()
        added = {t.content for t in self.library.get_added_tokens_decoder().values()}
        ranks = {bytes(letters[c] for c in token): i for token, i in self.library.get_vocab(with_added_tokens=True).items() if token not in added}
        self.merging = tiktoken.Encoding("vocabulary", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.lengths[i] = len(token)
        self.special = re.compile(b"|".join([_WIDE_SPACE, *(re.escape(t.encode()) for t in added)]))
        self.whole = self._proven(ranks)

    def _proven(self, ranks: dict[bytes, int]) -> np.ndarray:
        """Sorted hashes of the vocabulary strings that are a whole segment and encode as themselves."""
        strings = [t for t in ranks if re.fullmatch(rb"[ \n]?[^\x09-\x0d ]+", t) and _is_text(t)]
        alone = [t for t in strings if len(self.merging.encode_ordinary(t.decode())) == 1]
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in alone])])
        return np.sort(words.span_hashes(np.frombuffer(b"".join(alone), np.uint8), bounds[:-1], bounds[1:]))

    def _segments(self, chunk: words.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Byte spans that cover every text, and each text's bounds among them; white space that ends a text is one too."""
        last = np.zeros(chunk.texts, np.int64) + chunk.bounds[:-1]
        has_words = np.diff(chunk.word_bounds) > 0
        last[has_words] = chunk.ends[chunk.word_bounds[1:][has_words] - 1]
        tail = np.flatnonzero(last < chunk.bounds[1:])
        starts = np.concatenate([[0], chunk.ends[:-1]]) if len(chunk.ends) else chunk.ends
        firsts = chunk.word_bounds[:-1][has_words]
        starts[firsts] = chunk.bounds[:-1][has_words]
        at = chunk.word_bounds[tail + 1]
        added = np.concatenate([[0], np.cumsum(np.isin(np.arange(chunk.texts), tail))])
        return np.insert(starts, at, last[tail]), np.insert(chunk.ends, at, chunk.bounds[1:][tail]), chunk.word_bounds + added

    def _merge(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the given segments in a row, and where each segment's ids start and end."""
        blank = words.SPACE[data[ends - 1]]  # white space that ends a text: the next segment would change it
        single = blank | (ends - starts > LONG_SEGMENT)
        # A line feed keeps a text's first word apart from the segment before; its token is left out.
        opened = ~single & ~words.SPACE[data[starts]]
        sizes = np.where(single, 0, ends - starts) + opened
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        source = np.repeat(starts - opened - bounds[:-1], sizes) + np.arange(bounds[-1])
        joined = data[np.maximum(source, 0)]
        joined[bounds[:-1][opened]] = ord("\n")
        ids = np.array(self.merging.encode_ordinary(joined.tobytes().decode()), np.uint32)
        reached = np.concatenate([[0], np.cumsum(self.lengths[ids])])
        at = np.searchsorted(reached, bounds)
        first, last, alone, total = at[:-1] + opened, at[1:].copy(), [ids], len(ids)
        for k in np.flatnonzero(single):
            segment = data[starts[k] : ends[k]].tobytes().decode()
            own = self.merging.encode_ordinary(segment) if len(segment) <= LONG_SEGMENT else self.library.encode(segment, add_special_tokens=False).ids
            own = np.array(own, np.uint32)
            alone.append(own)
            first[k], last[k] = total, total + len(own)
            total += len(own)
        return np.concatenate(alone), np.stack([first, last])

    def _distinct(self, chunk: words.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Byte spans and hashes of the distinct segments, which of them each segment is, and text bounds."""
        starts, ends, bounds = self._segments(chunk)
        hashes, first, which = np.unique(words.span_hashes(chunk.data, starts, ends), return_index=True, return_inverse=True)
        return starts[first], ends[first], hashes, which, bounds

    def _exceptions(self, chunk: words.Chunk) -> dict[int, np.ndarray]:
        """Texts with added tokens or wide white space, encoded whole by the library."""
        raw = chunk.data.tobytes()
        texts = sorted({int(np.searchsorted(chunk.bounds, m.start(), "right")) - 1 for m in self.special.finditer(raw)})
        encoded = self.library.encode_batch([raw[chunk.bounds[k] : chunk.bounds[k + 1]].decode() for k in texts], add_special_tokens=False)
        return {k: np.array(e.ids, np.uint32) for k, e in zip(texts, encoded, strict=True)}

    def counts(self, column: pa.Array) -> np.ndarray:
        """Tokens of every text; a null text has none."""
        out = np.zeros(len(column), np.int64)
        for chunk in words.chunks(column, fold_case=False, size=CHUNK_BYTES):
            first, last, hashes, which, bounds = self._distinct(chunk)
            each = np.ones(len(hashes), np.int64)
            rest = np.flatnonzero(~np.isin(hashes, self.whole))
            if len(rest):
                starts, ends = self._merge(chunk.data, first[rest], last[rest])[1]
                each[rest] = ends - starts
            total = np.concatenate([[0], np.cumsum(each[which])])
            out[chunk.first : chunk.first + chunk.texts] = total[bounds[1:]] - total[bounds[:-1]]
            for k, ids in self._exceptions(chunk).items():
                out[chunk.first + k] = len(ids)
        return out

    def ids(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Token ids of every text, in order; a null text has none."""
        for chunk in words.chunks(column, fold_case=False, size=CHUNK_BYTES):
            first, last, _, which, bounds = self._distinct(chunk)
            ids, (starts, ends) = self._merge(chunk.data, first, last)
            each = (ends - starts)[which]
            total = np.concatenate([[0], np.cumsum(each)])
            flat = ids[np.repeat(starts[which] - total[:-1], each) + np.arange(total[-1])]
            exceptions = self._exceptions(chunk)
            for k in range(chunk.texts):
                yield exceptions[k] if k in exceptions else flat[total[bounds[k]] : total[bounds[k + 1]]]


def _is_text(token: bytes) -> bool:
    try:
        token.decode()
    except UnicodeDecodeError:
        return False
    return True


@lru_cache(maxsize=2)
def segment_tokenizer(path: str) -> SegmentTokenizer:
    """One tokenizer per file and Python process."""
    return SegmentTokenizer(path)


def token_counts(documents: DataFrame, path: str | None = None, limit: int = 512, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Size of every text: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and whether that is over ``limit``.

    ``path`` is a byte-level BPE file of the ``tokenizers`` library that every executor
    can read.  No begin, end or padding tokens are counted.  Null and empty texts have
    no bytes and no tokens; repeated rows give repeated results.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = segment_tokenizer(path or vocabulary_path())
        for batch in batches:
            tokens = tokenizer.counts(batch.column(1))
            sizes = np.diff(words.buffers(batch.column(1))[1])
            yield pa.record_batch({"doc_id": batch.column(0), "n_bytes": pa.array(sizes), "n_tokens": pa.array(tokens), "over_limit": pa.array(tokens > limit)})

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents."""
    return token_counts(spark.read.parquet(f"{root}/documents.parquet"))
