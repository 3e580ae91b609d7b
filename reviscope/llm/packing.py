"""Vector bin packing of tokenized documents into training sequences.

Every example asks for three things at once: tokens, one segment, and tokens that
bear loss.  An open sequence takes, of the examples that fit whole, the one whose
demand has the largest dot product with what the sequence has left.  When none
fits, one example is cut to fill the sequence exactly.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from reviscope.llm.shared import read_table


_SHOWN = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
#: The letter that stands for each byte in byte-level vocabularies: itself if it can be shown, else one from 256 on.
BYTE_LETTERS = {b: chr(b) for b in _SHOWN} | {
    b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _SHOWN)}

_LATIN = [chr(c) for c in range(0x180)]
#: What a text of Latin letters, usual punctuation and plain white space doesn't hold.
_OTHER = r"[^\t\n\r\x20-\x7e\xa1-ſ‐-‧€]"
_DIGITS = "".join(filter(str.isnumeric, _LATIN))
#: Pieces of such texts other than runs of letters.
_MARKS = re.compile(rf"'(?:s|t|re|ve|m|ll|d)|[{_DIGITS}]|[^\s{_DIGITS}{''.join(filter(str.isalpha, _LATIN))}]+")


class TextEncoder:
    """Token ids of texts by a byte-level tokenizer that lower-cases and marks the ends of words.

    Texts in Latin letters take a short way with the same result: a space after each
    piece stands for the end-of-word mark, and byte pairs merge by the rank of what they
    make.  This needs a vocabulary in which each token is made by one merge only.  Texts
    with other letters, control characters or special tokens go through the tokenizer itself.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer_json)
        vocabulary, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        letters = list(BYTE_LETTERS.values())
        merges = (m if isinstance(m, str) else " ".join(m) for m in spec["model"]["merges"])
        tokens = letters + [x + end for x in letters if x != BYTE_LETTERS[32]] + [m.replace(" ", "") for m in merges]
        values = {letter: byte for byte, letter in BYTE_LETTERS.items()}
        ranks = {bytes(map(values.get, t.removesuffix(end))) + b" " * t.endswith(end): rank
                 for rank, t in enumerate(tokens)}
        self.ids = np.array([vocabulary[t] for t in tokens], "<u4")
        self.pairs = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.other = re.compile("|".join([_OTHER] + [re.escape(t["content"]) for t in spec["added_tokens"]]))

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit numbers."""
        if self.other.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        spaced = _MARKS.sub(r" \g<0> ", text.lower())
        for space in "\t\n\r":
            spaced = spaced.replace(space, " ")
        return self.ids[self.pairs.encode_ordinary(spaced + " ")].tobytes() if spaced.strip() else b""


@lru_cache(1)
def encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder that a Python worker keeps from task to task."""
    return TextEncoder(tokenizer_json)


class Packer:
    """Packs examples into sequences within limits on tokens, segments and loss tokens.

    An example is [document number, next token, tokens left, prompt tokens left].
    """

    def __init__(self, max_tokens: int, max_segments: int, max_loss: int):
        self.limits = np.array([max_tokens, max_segments, max_loss], float)
        self.pool = np.zeros((0, 4), np.int64)
        self.sequences: list[list[tuple[int, int, int]]] = []
        self.open: list[tuple[int, int, int]] = []
        self.left = self.limits.copy()

    def add(self, examples: list[tuple[int, int, int, int]]) -> None:
        self.pool = np.concatenate([self.pool, np.array(examples, np.int64).reshape(-1, 4)])

    def close(self) -> None:
        """End the open sequence; one that is not full is cut into powers of two, which need no padding."""
        room = int(self.limits[0])
        tokens = room - int(self.left[0])
        if tokens == room:
            self.sequences.append(self.open)
        else:
            pieces = self.open[::-1]
            while tokens:
                want = 1 << (tokens.bit_length() - 1)
                tokens -= want
                part = []
                while want:
                    doc, start, length = pieces.pop()
                    take = min(want, length)
                    part.append((doc, start, take))
                    want -= take
                    if take < length:
                        pieces.append((doc, start + take, length - take))
                self.sequences.append(part)
        self.open, self.left = [], self.limits.copy()

    def pack(self, least: int) -> None:
        """Place examples until at most ``least`` are left."""
        while len(self.pool) > least:
            length, prompt = self.pool[:, 2], self.pool[:, 3]
            fits = np.minimum(length, np.minimum(self.left[0], prompt + self.left[2]))
            if self.left[1] < 1 or fits.max() < 1:
                self.close()
                continue
            whole = fits == length
            if whole.any():
                scaled = self.left / self.limits ** 2
                score = (length * scaled[0] + scaled[1]
                         + np.maximum(length - prompt, 0) * scaled[2])
                best = int(np.argmax(np.where(whole, score, -1)))
            else:
                best = int(np.argmax(fits))
            doc, start, tokens, before = self.pool[best]
            take = int(fits[best])
            self.open.append((int(doc), int(start), take))
            self.left -= (take, 1, max(take - before, 0))
            if take == tokens:
                self.pool[best] = self.pool[-1]
                self.pool = self.pool[:-1]
            else:
                self.pool[best] = (doc, start + take, tokens - take, max(before - take, 0))
            if self.left[0] < 1:
                self.close()


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                   text_col: str = "text", prompt_col: str | None = None,
                   max_tokens: int = 4096, max_segments: int = 1024,
                   max_loss_tokens: int | None = None, end_id: int = 2, pool_size: int = 1024,
                   pool_tokens: int = 4_000_000) -> DataFrame:
    """Cut documents into pieces and place each in a sequence.

    A document's tokens are those of ``prompt_col``, which bear no loss, then those of
    ``text_col`` and ``end_id``, which do.  Null texts are empty.  Each task packs the
    documents of its partition, holding ``pool_size`` of them or ``pool_tokens`` tokens
    at a time, so nothing is shuffled; only a partition's last sequence is short, and
    it is cut into lengths that are powers of two.

    Returns a row per piece: the document's id, ``start`` and ``length`` in its tokens,
    ``ids`` (little-endian unsigned 32-bit numbers), ``doc_tokens``, ``loss_tokens``,
    ``sequence_id`` and ``offset`` in that sequence.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    id_type = docs.schema[id_col].dataType
    names = ["start", "length", "ids", "doc_tokens", "loss_tokens", "sequence_id", "offset"]
    schema = T.StructType([T.StructField("doc_id", id_type)] + [
        T.StructField(n, T.BinaryType() if n == "ids" else T.LongType()) for n in names])
    arrow = pa.schema([(f.name, to_arrow_type(f.dataType)) for f in schema])
    end = np.array([end_id], "<u4").tobytes()
    max_loss = max_loss_tokens or max_tokens

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer.value).encode
        packer = Packer(max_tokens, max_segments, max_loss)
        held: dict[int, list] = {}  # document number: id, token bytes, prompt tokens, tokens not given out
        first = TaskContext.get().partitionId() << 33
        given = number = 0

        def out() -> Iterator[pa.RecordBatch]:
            nonlocal given
            rows = []
            for sequence in packer.sequences:
                offset = 0
                for doc, start, length in sequence:
                    key, ids, prompt, _ = held[doc]
                    loss = max(0, start + length - max(start, prompt))
                    rows.append((key, start, length, ids[4 * start:4 * (start + length)],
                                 len(ids) // 4, loss, first + given, offset))
                    offset += length
                    held[doc][3] -= length
                    if not held[doc][3]:
                        del held[doc]
                given += 1
            packer.sequences = []
            for i in range(0, len(rows), 5000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows[i:i + 5000]), arrow)],
                    schema=arrow)

        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                texts = [encode(text or "") for text in part.column(1).to_pylist()]
                prompts = ([encode(text or "") for text in part.column(2).to_pylist()] if prompt_col
                           else [b""] * len(texts))
                new = []
                for key, prompt, text in zip(part.column(0).to_pylist(), prompts, texts):
                    ids = prompt + text + end
                    held[number] = [key, ids, len(prompt) // 4, len(ids) // 4]
                    new.append((number, 0, len(ids) // 4, len(prompt) // 4))
                    number += 1
                packer.add(new)
                while len(packer.pool) > pool_size or packer.pool[:, 2].sum() > pool_tokens:
                    packer.pack(min(pool_size, len(packer.pool) * 3 // 4))
                yield from out()
        packer.pack(0)
        if packer.open:
            packer.close()
        yield from out()

    columns = [id_col, text_col] + ([prompt_col] if prompt_col else [])
    return docs.select(*columns).mapInArrow(pack, schema)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens; a row per piece."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(read_table(spark, data_dir, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
