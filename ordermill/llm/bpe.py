"""Byte-pair encoding with reuse of chunks that documents share, and decoding.

A rolling hash over eight bytes cuts texts where their content says so, so a
passage that stands in several documents gives the same chunks in each, at
whatever offset. A task encodes each chunk once and keeps the result for the
documents to come. An encoding may not stop where a chunk does, so the text around
each join is encoded again, outwards to the nearest places where both
encodings are certain to agree with that of the whole text.

Token ids travel as binary columns of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.text import read_documents, with_results

# How byte-level vocabularies split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Chunks have 2**CHUNK_BITS bytes on average; a task keeps encoded ones of so many bytes in all.
CHUNK_BITS = 9
KEPT_BYTES = 4_000_000


def byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for bytes in vocabulary files: visible Latin-1
    bytes stand for themselves, the others take characters from 256 on, in order."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """A byte-level BPE vocabulary from its tokenizer file."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        alphabet = byte_alphabet()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.tokens = [b""] * (max([*ranks.values(), *special.values()]) + 1)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self.tokens[i] = token
        self.lengths = np.array([len(t) for t in self.tokens], dtype=np.int64)

    def encode(self, text: bytes) -> np.ndarray:
        return self.encoding.encode_to_numpy(text.decode(), allowed_special="all")

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def chunk_cuts(data: np.ndarray, bits: int = CHUNK_BITS) -> np.ndarray:
    """Positions where a new chunk begins, each told by the eight bytes before it alone;
    never inside a character."""
    if len(data) <= 8:
        return np.empty(0, dtype=np.int64)
    four = data[:-3].astype(np.uint32)
    for k in (1, 2, 3):
        four |= data[k : len(data) - 3 + k].astype(np.uint32) << np.uint32(8 * k)
    rolled = (four[:-4] * np.uint32(0x9E3779B1)) ^ (four[4:] * np.uint32(0x85EBCA6B))
    rolled ^= rolled >> np.uint32(16)
    rolled *= np.uint32(0xC2B2AE35)
    cuts = np.flatnonzero(rolled[:-1] >> np.uint32(32 - bits) == 0) + 8
    return cuts[data[cuts] & 0xC0 != 0x80]


def agreed_cuts(data: np.ndarray) -> np.ndarray:
    """Positions where a token begins in any encoding that covers them: a space between two
    characters that are surely visible, of any script."""
    ascii_visible = (data > 0x20) & (data < 0x7F)
    # No white space of any kind begins with these bytes.
    begins = ascii_visible | (data >= 0xC3) & ((data < 0xE1) | (data > 0xE3))
    return np.flatnonzero((data[1:-1] == 0x20) & (ascii_visible | (data >= 0x80))[:-2] & begins[2:]) + 1


class ChunkEncoder:
    """Encodes texts chunk by chunk, remembering the chunks it has seen."""

    def __init__(self, vocab: Vocabulary, bits: int = CHUNK_BITS, kept: int = KEPT_BYTES):
        self.vocab, self.bits, self.kept = vocab, bits, kept
        self.known: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}
        self.held = 0
        self.reused = 0

    def chunk(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of a chunk, and the byte where each token ends."""
        found = self.known.get(text)
        if found is None:
            ids = self.vocab.encode(text)
            found = ids, np.cumsum(self.vocab.lengths[ids], dtype=np.int32)
            size = len(text) + ids.nbytes + found[1].nbytes
            if self.held + size > self.kept:
                self.known.clear()
                self.held = 0
            if size <= self.kept:
                self.known[text] = found
                self.held += size
        else:
            self.reused += 1
        return found

    def encode(self, text: str) -> np.ndarray:
        """Exactly the ids of the text encoded as a whole."""
        raw = text.encode()
        data = np.frombuffer(raw, dtype=np.uint8)
        cuts = chunk_cuts(data, self.bits)
        if not len(cuts):
            return self.chunk(raw)[0]
        agreed = agreed_cuts(data)
        after = np.searchsorted(agreed, cuts)
        before = np.searchsorted(agreed, cuts, side="right") - 1
        # Around each join: from the last agreed position up to it, to the first from it on.
        lefts = np.where(before >= 0, agreed[before], 0) if len(agreed) else np.zeros(len(cuts), dtype=np.int64)
        rights = np.where(after < len(agreed), agreed[np.minimum(after, len(agreed) - 1)], len(raw)) if len(agreed) else np.full(len(cuts), len(raw))
        parts, done, start = [], 0, 0
        for end, left, right in zip([*cuts.tolist(), len(raw)], [*lefts.tolist(), len(raw)], [*rights.tolist(), len(raw)]):
            if left > done:
                ids, ends = self.chunk(raw[start:end])
                parts.append(ids[np.searchsorted(ends, done - start, side="right") : np.searchsorted(ends, left - start, side="right")])
                done = left
            if right > done:
                parts.append(self.vocab.encode(raw[done:right]))
                done = right
            start = end
        return np.concatenate(parts)


def encoded(text: Column, vocab_path: str) -> Column:
    """A struct of the text's token ids as binary, empty for NULL and for an empty text, and of
    the text that they decode to; bytes that form no character become U+FFFD."""

    @F.arrow_udf("struct<ids: binary, text: string>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = ChunkEncoder(vocabulary(vocab_path))
        for batch in batches:
            ids, texts = [], []
            for scalar in batch:
                text = scalar.as_py()
                own = encoder.encode(text) if text else np.empty(0, dtype=np.uint32)
                ids.append(own.astype("<u4").tobytes())
                texts.append(encoder.vocab.decode(own))
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(texts, pa.string())], ["ids", "text"])

    return encode_texts(text)


def default_vocabulary() -> str:
    """``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names, which every executor has."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize(df: DataFrame, vocab_path: str, text: str = "text") -> DataFrame:
    """``df`` with ``token_ids`` (binary) and ``decoded_text``, what they decode to. NULL counts
    as an empty text. Columns with these names are replaced; every row is encoded."""
    done = with_results(df, {"token_ids": encoded(F.col(text), vocab_path)})
    return with_results(done, {"token_ids": F.col("token_ids.ids"), "decoded_text": F.col("token_ids.text")})


def token_digests(df: DataFrame, vocab_path: str, keep_ids: bool = False) -> DataFrame:
    """Per document: its number of tokens, digests of its ids and of the decoded text and, if asked for, the ids."""
    done = tokenize(df.select("doc_id", "text"), vocab_path)
    return done.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
        *(["token_ids"] if keep_ids else []),
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again."""
    return token_digests(read_documents(spark, tables_dir), default_vocabulary())
