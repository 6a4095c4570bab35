"""Token ids of a corpus in binary files, each id in as few bits as the vocabulary needs.

A file holds the documents of one range of ``doc_id``, in order:

    magic     8 bytes
    blocks    BLOCK_IDS ids each, the last one fewer; id i of a block takes the
              bits i * width to (i + 1) * width, lowest bit first
    offsets   where each block starts and the last one ends, as 64-bit integers
    documents an Arrow stream of doc_id and n_tokens
    trailer   width, number of ids, of blocks, and of bytes of the documents, then the magic

All integers are little-endian.  Any run of ids is read from its own blocks
alone.  The folder's ``index`` table names the files that count, in order: a
task that failed or ran twice leaves at most a file that is not listed.
"""

from __future__ import annotations

import functools
import json
import os
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType
from tokenizers import Tokenizer

from candlestack.llm import byte_words
from candlestack.llm import text as T

MAGIC = b"TOKENID1"
TRAILER = struct.Struct("<4q8s")
BLOCK_IDS = 1 << 16
#: Bytes of text encoded together, and ids returned together.
CHUNK_BYTES = 10 << 20
BATCH_IDS = 1 << 20

#: Text rules under which the words between spaces are encoded independently of each other.
BY_WORD = (
    {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
         "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]})

SPACE, DIGIT, LETTER, MARK = 1, 2, 3, 4
#: Other bytes (not ASCII, control characters, and those of "'s" and "<|...|>") leave their word whole.
_CLASS = byte_words.classes(
    space=b" \t\n\x0b\f\r", digit=b"0123456789", letter=bytes(range(65, 91)) + bytes(range(97, 123)),
    mark=bytes(b for b in range(33, 127) if not chr(b).isalnum() and b not in b"'|"))


def default_vocabulary() -> str:
    """The tokenizer file in the folder that the environment names in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class Encoder:
    """Encodes texts with a tokenizer file of the ``tokenizers`` library, without its special tokens added.

    Where the tokenizer's rules allow it (``BY_WORD``), each distinct word of a
    chunk is encoded once.  The ids are those of the whole text either way.
    """

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        rules = json.loads(spec)
        self._whole = Tokenizer.from_str(spec)
        self._by_word = (rules["normalizer"], rules["pre_tokenizer"]) == BY_WORD
        bare = dict.fromkeys(("normalizer", "pre_tokenizer", "post_processor", "truncation", "padding"))
        self._bare = Tokenizer.from_str(json.dumps(rules | bare | {"added_tokens": []}))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of each text's ids; a null is empty."""
        if not self._by_word:
            ids = _lists(self._whole, [t or "" for t in texts.to_pylist()])
            return ids.values.to_numpy(), np.diff(ids.offsets.to_numpy())
        data, places = byte_words.bytes_of(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        kind = _CLASS[data]
        inside = kind != SPACE
        word = byte_words.first_of_run(inside, places)
        whole = np.logical_or.reduceat(kind == 0, np.flatnonzero(word)) if word.any() else np.zeros(0, bool)
        in_whole = np.append(False, whole)[np.cumsum(word)]
        first = word.copy()
        first[1:] |= inside[1:] & ~in_whole[1:] & ((kind[1:] != kind[:-1]) | (kind[1:] == DIGIT))
        pieces = byte_words.cut(np.where(in_whole, data, byte_words.LOWER[data]), inside, first).dictionary_encode()
        codes = pieces.indices.to_numpy()
        as_whole = np.zeros(len(pieces.dictionary), bool)
        as_whole[codes] = in_whole[first]
        found = pieces.dictionary.cast(pa.large_string())
        known = pa.concat_arrays([_lists(tokenizer, found.filter(pa.array(chosen)).to_pylist())
                                  for tokenizer, chosen in ((self._bare, ~as_whole), (self._whole, as_whole))])
        place = np.empty(len(found), np.int64)  # of each piece in ``known``, plain ones first
        place[np.argsort(as_whole, kind="stable")] = np.arange(len(found))
        ids = known.take(pa.array(place[codes]))
        ends = np.append(0, np.cumsum(np.diff(ids.offsets.to_numpy())))
        before = np.append(0, np.cumsum(first))[places]  # pieces before each text
        return ids.flatten().to_numpy(), np.diff(ends[before])


def _lists(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    found = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    return pa.array(found, pa.large_list(pa.uint32()))


@functools.lru_cache(maxsize=2)
def _encoder(spec: str) -> Encoder:
    return Encoder(spec)


def pack(ids: np.ndarray, width: int) -> bytes:
    """``ids`` in ``width`` bits each, filled up to whole bytes."""
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8), bitorder="little").reshape(-1, 32)
    return np.packbits(bits[:, :width], bitorder="little").tobytes()


def unpack(data: bytes, width: int, n: int) -> np.ndarray:
    """The first ``n`` ids of packed ``data``."""
    bits = np.zeros((n, 32), np.uint8)
    bits[:, :width] = np.unpackbits(np.frombuffer(data, np.uint8), count=n * width, bitorder="little").reshape(n, width)
    return np.packbits(bits, bitorder="little").view("<u4")


class Writer:
    """Writes one file: the ids of its documents piece by piece, then what finds them."""

    def __init__(self, out: BinaryIO, width: int):
        self._out, self._width, self._waiting = out, width, []
        self._held = self.written = 0
        self._offsets = [out.write(MAGIC)]

    def add(self, ids: np.ndarray) -> None:
        self._waiting.append(ids)
        self._held += len(ids)
        if self._held >= BLOCK_IDS:
            self._flush(self._held - self._held % BLOCK_IDS)

    def _flush(self, n: int) -> None:
        ids = np.concatenate(self._waiting) if self._waiting else np.zeros(0, np.uint32)
        for start in range(0, n, BLOCK_IDS):
            self._offsets.append(self._offsets[-1] + self._out.write(pack(ids[start:min(start + BLOCK_IDS, n)], self._width)))
        self._waiting, self._held, self.written = [ids[n:]], len(ids) - n, self.written + n

    def finish(self, documents: pa.Table) -> None:
        self._flush(self._held)
        self._out.write(np.array(self._offsets, "<i8").tobytes())
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, documents.schema) as stream:
            stream.write_table(documents)
        found = sink.getvalue()
        self._out.write(found)
        self._out.write(TRAILER.pack(self._width, self.written, len(self._offsets) - 1, len(found), MAGIC))


class Reader:
    """Reads any run of ids from one file without the rest."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        source.seek(end := source.size() - TRAILER.size)
        self.width, self.n_ids, blocks, size, magic = TRAILER.unpack(source.read(TRAILER.size))
        if magic != MAGIC:
            raise ValueError("not a file of token ids")
        source.seek(end - size - 8 * (blocks + 1))
        self._offsets = np.frombuffer(source.read(8 * (blocks + 1)), "<i8")
        self.documents = pa.ipc.open_stream(source.read(size)).read_all()

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from number ``start`` up to ``end``, counted through the file."""
        if start >= end:
            return np.zeros(0, np.uint32)
        low, high = start // BLOCK_IDS, -(-end // BLOCK_IDS)
        self._source.seek(int(self._offsets[low]))
        data, found = self._source.read(int(self._offsets[high] - self._offsets[low])), []
        for block in range(low, high):
            n = min(BLOCK_IDS, self.n_ids - block * BLOCK_IDS)
            found.append(unpack(data[self._offsets[block] - self._offsets[low]:self._offsets[block + 1] - self._offsets[low]],
                                self.width, n))
        return np.concatenate(found)[start - low * BLOCK_IDS:end - low * BLOCK_IDS]


def write(docs: DataFrame, vocabulary: str, path: str, end_id: int = 1, text: str = "text") -> None:
    """Encode every text of ``docs``, end it with ``end_id``, and write the ids to files in the new folder ``path``.

    Documents are in ascending order of ``doc_id``, a null first; rows with equal
    ids are all kept, in an order that depends on their texts alone.  A null
    text counts as empty.  ``vocabulary`` is a tokenizer file, read by the caller's
    process.  ``path`` must be a folder that all executors share.
    """
    T.small_batches(docs.sparkSession)
    with open(vocabulary, encoding="utf-8") as f:
        spec = f.read()
    width = max(Tokenizer.from_str(spec).get_vocab_size() - 1, end_id, 1).bit_length()
    tie = F.xxhash64("text").alias("tie")
    ordered = docs.select("doc_id", docs[text].alias("text")).select("*", tie).repartitionByRange(
        "doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
    schema = StructType([StructField("part", LongType()), StructField("file", StringType()),
                         StructField("first_id", docs.schema["doc_id"].dataType),
                         StructField("documents", LongType()), StructField("tokens", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        large = byte_words.chunks((b for b in batches if b.num_rows), "text", CHUNK_BYTES)
        chunk = next(large, None)
        if chunk is None:
            return
        encoder, name = _encoder(spec), f"{uuid.uuid4().hex}.ids"
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(folder)
        documents = []
        with store.open_output_stream(f"{folder}/{name}") as out:
            writer = Writer(out, width)
            while chunk is not None:
                ids, sizes = encoder.encode(chunk["text"])
                writer.add(np.insert(ids, np.cumsum(sizes), end_id))
                documents.append(pa.table({"doc_id": chunk["doc_id"], "n_tokens": pa.array(sizes + 1, pa.int64())}))
                chunk = next(large, None)
            found = pa.concat_tables(documents)
            writer.finish(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([name]), found["doc_id"][:1].combine_chunks(),
             pa.array([len(found)], pa.int64()), pa.array([writer.written], pa.int64())], names=schema.names)
    ordered.mapInArrow(run, schema).write.parquet(f"{path}/index")


def read(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files in ``path``: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it.  ``ids`` holds the
    document's ids as little-endian unsigned 32-bit integers.
    """
    T.small_batches(spark)
    index = spark.read.parquet(f"{path}/index")
    files, start = [], 0
    for number, row in enumerate(index.orderBy("part").select("file", "tokens").collect()):  # one row per file
        files.append((number, row["file"], start))
        start += row["tokens"]
    schema = StructType([StructField("doc_id", index.schema["first_id"].dataType), StructField("start", LongType()),
                         StructField("n_tokens", LongType()), StructField("ids", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        for name, before in ((r["file"], r["start"]) for b in batches for r in b.to_pylist()):
            with store.open_input_file(f"{folder}/{name}") as source:
                reader = Reader(source)
                places = np.append(0, np.cumsum(reader.documents["n_tokens"].to_numpy()))
                low = 0
                while low < len(places) - 1:
                    high = max(low + 1, int(np.searchsorted(places, places[low] + BATCH_IDS, "right")) - 1)
                    own = places[low:high + 1]
                    ids = np.ascontiguousarray(reader.ids(int(own[0]), int(own[-1])), "<u4")
                    offsets = pa.py_buffer((4 * (own - own[0])).astype(np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [reader.documents["doc_id"][low:high].combine_chunks(), pa.array(before + own[:-1]), pa.array(np.diff(own)),
                         pa.Array.from_buffers(pa.binary(), high - low, [None, offsets, pa.py_buffer(ids)])], names=schema.names)
                    low = high
    listed = spark.createDataFrame(files, "number int, file string, start long")
    return listed.repartitionById(max(1, len(files)), "number").mapInArrow(run, schema)
