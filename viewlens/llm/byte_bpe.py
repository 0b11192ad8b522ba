"""Byte-level BPE encoding and decoding of whole texts.

A rank file lists token byte strings, one per line, as base64 and rank. The
``tokenizers`` library works on characters, so each byte is mapped to a
printable character of its own, tokens are spelt in these characters, and
every way to join two tokens into a third is a merge in rank order. Encoding
runs over Arrow batches. Texts are cut into pieces (words, numbers, runs of
signs), which are encoded separately and repeat a lot, so each distinct piece
is encoded once. Ids are stored packed as little-endian unsigned 32-bit
integers, the form that training readers map into memory. Decoding looks the
ids up in the byte table and joins the bytes, so characters that were split
over several tokens come back whole.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from viewlens.llm.texts import sliced
from viewlens.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Known pieces that a task keeps; beyond that it starts afresh.
KNOWN_PIECES = 200_000
# Splits a text into the pieces that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> list[str]:
    """The character of each byte: itself where printable, else the next one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


@lru_cache(maxsize=2)
def token_bytes(path: str) -> list[bytes]:
    """Byte string of each id; ids that the file leaves out are empty."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks.get(i, b"") for i in range(max(ranks) + 1)]


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    """The rank file as a tokenizer of single pieces, without special tokens."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    letters = byte_characters()
    spelt = {token: "".join(letters[b] for b in token) for token in token_bytes(path) if token}
    merges = []
    for token, word in spelt.items():
        merges += [(word[:i], word[i:]) for i in range(1, len(token))
                   if token[:i] in spelt and token[i:] in spelt]
    vocabulary = {spelt[token]: i for i, token in enumerate(token_bytes(path)) if token}
    merges.sort(key=lambda pair: vocabulary[pair[0] + pair[1]])
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return tokenizer


def _packed(numbers: Iterable[int]) -> bytes:
    return np.fromiter(numbers, "<u4").tobytes()


def _starts(pieces: list[str], known: dict[str, tuple[bytes, list[int]]]) -> bytes:
    """Position in the text of the first character of each token."""
    begins = accumulate(map(len, pieces), initial=0)
    return _packed(begin + start for begin, piece in zip(begins, pieces) for start in known[piece][1])


def encode_texts(docs: DataFrame, ranks: str, text: str = "text", offsets: bool = False) -> DataFrame:
    """``docs`` with ``tokens``, the packed ids of ``text``, in place of ``text``.

    With ``offsets``, ``starts`` holds the packed position of each token's
    first character in the text. A null text is empty and has no tokens.
    Other columns stay; an older ``tokens`` or ``starts`` column is replaced.
    """
    added = ["tokens", "starts"] if offsets else ["tokens"]
    rest = [c for c in docs.columns if c not in added and c != text]
    own = [f"c{i}" for i in range(len(rest))]  # so that no name can clash

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, split = load_tokenizer(ranks), regex.compile(PATTERN).findall
        # The fast form leaves out offsets.
        encode_pieces = tokenizer.encode_batch if offsets else tokenizer.encode_batch_fast
        known: dict[str, tuple[bytes, list[int]]] = {}
        for batch in sliced(batches, "text"):
            texts = [split(text or "") for text in batch.column("text").to_pylist()]
            pieces = set(chain.from_iterable(texts))
            if len(known) > KNOWN_PIECES:
                known.clear()
            new = list(pieces - known.keys())
            for piece, code in zip(new, encode_pieces(new, add_special_tokens=False)):
                known[piece] = _packed(code.ids), [start for start, _ in code.offsets] if offsets else []
            ids = {piece: known[piece][0] for piece in pieces}
            columns = [*(batch.column(c) for c in own),
                       pa.array([b"".join(map(ids.__getitem__, text)) for text in texts], pa.binary())]
            if offsets:
                columns.append(pa.array([_starts(text, known) for text in texts], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, [*own, *added])

    rows = docs.select(*(F.col(c).alias(o) for c, o in zip(rest, own)), F.col(text).alias("text"))
    schema = rows.select(*own).schema
    for name in added:
        schema = schema.add(name, "binary")
    return rows.mapInArrow(encode, schema).toDF(*rest, *added)


def decode_tokens(rows: DataFrame, ranks: str, tokens: str = "tokens", name: str = "decoded") -> DataFrame:
    """``rows`` with ``name``, the bytes that the packed ids in ``tokens`` stand for."""
    rest = [c for c in rows.columns if c != name]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(ranks)
        for batch in sliced(batches, tokens):
            texts = [b"".join(map(table.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))
                     for ids in batch.column(tokens).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(texts, pa.binary())],
                                             [*rest, name])

    return rows.select(*rest).mapInArrow(decode, rows.select(*rest).schema.add(name, "binary"))


def ranks_path(folder: str | None = None) -> str:
    """The multilingual rank file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and report size and digests of both.

    (doc_id, n_tokens, ids_sha256, decoded_sha256): the digests cover the
    packed ids and the decoded bytes, so two runs or two libraries can be
    compared without storing texts.
    """
    ranks = ranks_path(tokenizer_dir)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    rows = decode_tokens(encode_texts(docs, ranks), ranks)
    return rows.select("doc_id", F.expr("octet_length(tokens) div 4").alias("n_tokens"),
                       F.sha2("tokens", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
