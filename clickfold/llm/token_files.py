"""Token ids of documents in compressed files that are read back in parallel.

Documents are sorted by id and tokenized, and every task writes its part of them
as files. The ids of a file are coded by a range asymmetric numeral system with
one static table of frequencies, counted over the file. A file is cut into
blocks of whole documents. Each block starts from the coder states stored with
it and has a checksum, so any block can be read without those before it. Within
a block, many coders take turns, and array operations move all of them at once.

Spark commits the directory of blocks. Files of a task that was lost and run
again are not in it, so readers never see them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickfold.session import new_work_dir

#: Tokens in a block and in a file, from which the next one starts, and coders that take turns in a full block.
BLOCK_TOKENS, FILE_TOKENS, CODERS = 1 << 18, 1 << 23, 1024
#: Bytes of text tokenized at once, and different words whose ids a task keeps.
TEXT_BYTES, KEPT_WORDS = 8_000_000, 1_000_000

DIRECTORY = "part long, place long, file string, table long, start long, length long, n_tokens long"

LOW = np.uint64(32)

#: Texts to the ids of all of them, one after the other, and the number of ids of each.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions from each start on, as many as its size."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


class KnownWords:
    """The ids of words that a tokenizer has met. They are kept until there are ``KEPT_WORDS``."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task for every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids, self.ends = np.array([], dtype=np.uint32), np.array([0])

    def ids_of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of different words, one after the other, and the number of ids of each."""
        if len(self.places) > KEPT_WORDS:
            self.forget()
        place = np.array([self.places.get(w, -1) for w in words], dtype=np.int64)
        unknown = np.flatnonzero(place < 0)
        new = [words[i] for i in unknown]
        place[unknown] = np.arange(len(self.places), len(self.places) + len(new))
        self.places.update(zip(new, place[unknown].tolist()))
        found = [x.ids for x in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), dtype=np.uint32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(x) for x in found], dtype=np.int64)])
        sizes = self.ends[place + 1] - self.ends[place]
        return self.ids[spans(self.ends[place], sizes)], sizes


@lru_cache(maxsize=1)
def known_words(definition: str) -> KnownWords:
    """Shared by the tasks that a Python worker runs one after the other."""
    return KnownWords(definition)


class WordEncoder:
    """Ids of whole texts, each followed by an end id, for tokenizers that drop white space and part words from sentence marks.

    Such a tokenizer gives a word the same ids wherever it stands, so each
    different word is encoded once. Null texts have only the end id.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        with open(tokenizer_file, encoding="utf-8") as file:
            self.definition, self.end_id = file.read(), end_id

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        apart = pc.replace_substring_regex(pc.fill_null(texts, ""), r"([\pL\pN])([.,;:!?])", r"\1 \2")
        split = pc.ascii_split_whitespace(apart)
        coded = split.flatten().dictionary_encode()
        ids, sizes = known_words(self.definition).ids_of(coded.dictionary.to_pylist())
        word = coded.indices.to_numpy()
        starts, sizes = (np.cumsum(sizes) - sizes)[word], sizes[word]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(pc.list_value_length(split).to_numpy())]
        return np.insert(ids[spans(starts, sizes)], ends, self.end_id), np.diff(ends, prepend=0) + 1


def frequencies(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Counts scaled to a sum of ``2 ** bits``, none of them to zero."""
    bits = max(16, (16 * len(counts)).bit_length())
    scaled = 1 + (counts * (((1 << bits) - len(counts)) / counts.sum())).astype(np.int64)
    scaled[np.argmax(scaled)] += (1 << bits) - scaled.sum()
    return scaled.astype(np.uint64), bits


def encode(symbols: np.ndarray, frequency: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The coder states to start decoding from, and the words they read on the way."""
    coders = max(1, min(CODERS, len(symbols) // 256))
    states, shift = np.full(coders, 1 << 32, dtype=np.uint64), np.uint64(bits)
    start, out = np.cumsum(frequency) - frequency, []
    for at in reversed(range(0, len(symbols), coders)):
        now = symbols[at:at + coders]
        f, x = frequency[now], states[:len(now)]
        full = (x >> LOW) >= (f << (LOW - shift))
        out.append(x[full].astype(np.uint32))
        x = np.where(full, x >> LOW, x)
        whole = x // f
        states[:len(now)] = (whole << shift) + (x - whole * f) + start[now]
    return states, np.concatenate(out[::-1] or [np.array([], dtype=np.uint32)])


def decode(states: np.ndarray, words: np.ndarray, size: int, frequency: np.ndarray, bits: int) -> np.ndarray:
    """The ``size`` symbols that :func:`encode` was given."""
    states, shift, mask = states.copy(), np.uint64(bits), np.uint64((1 << bits) - 1)
    symbol_of = np.repeat(np.arange(len(frequency), dtype=np.uint32), frequency.astype(np.int64))
    start, out, read = np.cumsum(frequency) - frequency, np.empty(size, dtype=np.uint32), 0
    for at in range(0, size, len(states)):
        x = states[:size - at]
        slot = x & mask
        now = symbol_of[slot]
        out[at:at + len(now)] = now
        x = frequency[now] * (x >> shift) + slot - start[now]
        empty = np.flatnonzero(x >> LOW == 0)
        x[empty] = (x[empty] << LOW) | words[read:read + len(empty)]
        read += len(empty)
        states[:len(x)] = x
    return out


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays behind their sizes and a checksum of it all."""
    data = np.array([len(a) for a in arrays], dtype="<u8").tobytes() + b"".join(a.tobytes() for a in arrays)
    return zlib.crc32(data).to_bytes(4, "little") + data


def unpack(data: bytes, *kinds: str) -> list[np.ndarray]:
    if zlib.crc32(data[4:]) != int.from_bytes(data[:4], "little"):
        raise ValueError("checksum of a block of token ids does not match")
    at, out = 4 + 8 * len(kinds), []
    for kind, size in zip(kinds, np.frombuffer(data, "<u8", len(kinds), 4)):
        out.append(np.frombuffer(data, kind, int(size), at))
        at += out[-1].nbytes
    return out


def pack_documents(documents: list[tuple[np.ndarray, ...]], block_tokens: int) -> Iterator[tuple[bytes, int]]:
    """The table and then the blocks of a file, each with its number of tokens.

    ``documents`` are batches of (ids of documents, whether they have one,
    number of tokens, tokens).
    """
    names, named, sizes, tokens = (np.concatenate(x) for x in zip(*documents))
    counts = np.bincount(tokens)
    kinds = np.flatnonzero(counts)
    symbol_of = np.cumsum(counts > 0) - 1
    frequency, bits = frequencies(counts[kinds])
    yield pack(kinds.astype("<u4"), frequency.astype("<u8")), 0
    ends, first = np.cumsum(sizes), 0
    while first < len(sizes):
        start = ends[first] - sizes[first]
        last = min(int(np.searchsorted(ends, start + block_tokens)), len(sizes) - 1) + 1
        states, words = encode(symbol_of[tokens[start:ends[last - 1]]], frequency, bits)
        part = slice(first, last)
        yield pack(names[part].astype("<i8"), named[part].astype("u1"), sizes[part].astype("<u8"), states.astype("<u8"),
                   words.astype("<u4")), int(ends[last - 1] - start)
        first = last


def write_token_files(documents: DataFrame, encoder: Encoder, folder: str, block_tokens: int = BLOCK_TOKENS,
                      file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Write the tokens of doc_id and text, in ascending order of doc_id, to ``folder``; returns the block directory.

    Rows without an id come first. Rows that repeat an id stay apart, ordered by
    a hash of their text. Other columns are not read.
    """
    def write(batches):
        task, place, held, count, number = TaskContext.get(), 0, [], 0, 0

        def end_file():
            nonlocal place, count, number
            store, path = fs.FileSystem.from_uri(folder)
            store.create_dir(path)
            name, rows = f"{task.partitionId():05d}-{number:04d}-{task.taskAttemptId()}.tokens", []
            with store.open_output_stream(f"{path}/{name}", compression=None) as file:
                for data, tokens in pack_documents(held, block_tokens):
                    rows.append((task.partitionId(), place, name, len(data) if not rows else rows[0][3], file.tell(), len(data), tokens))
                    place += tokens
                    file.write(data)
            held.clear()
            count, number = 0, number + 1
            columns = zip(DIRECTORY.split(", "), zip(*rows[1:]))
            return pa.RecordBatch.from_pydict({name.split()[0]: list(values) for name, values in columns})

        for batch in batches:
            names, texts = batch.column("doc_id"), batch.column("text")
            piece = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64)) // TEXT_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(texts)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                tokens, sizes = encoder(texts.slice(a, b - a))
                own = names.slice(a, b - a)
                held.append((pc.fill_null(own, 0).to_numpy(), own.is_valid().to_numpy(zero_copy_only=False), sizes, tokens))
                count += len(tokens)
                if count >= file_tokens:
                    yield end_file()
        if held:
            yield end_file()

    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
    laid = rows.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    laid.select("doc_id", "text").mapInArrow(write, DIRECTORY).write.parquet(f"{folder}/directory")
    return spark.read.schema(DIRECTORY).parquet(f"{folder}/directory")


def read_token_files(directory: DataFrame, folder: str) -> DataFrame:
    """The documents of all blocks in ``directory``: doc_id, start, n_tokens and ids.

    ``start`` counts the tokens of all documents before it. ``ids`` are
    little-endian unsigned integers of 32 bits. A damaged block raises an error.
    """
    def read(batches):
        (store, path), name, file, kinds, frequency = fs.FileSystem.from_uri(folder), None, None, None, None
        for batch in batches:
            for block in batch.to_pylist():
                if block["file"] != name:
                    name, file = block["file"], store.open_input_file(f"{path}/{block['file']}")
                    kinds, frequency = unpack(file.read_at(block["table"], 0), "<u4", "<u8")
                names, named, sizes, states, words = unpack(file.read_at(block["length"], block["start"]), "<i8", "u1", "<u8", "<u8", "<u4")
                bits = int(frequency.sum()).bit_length() - 1
                tokens = kinds[decode(states, words, block["n_tokens"], frequency, bits)]
                ends = np.cumsum(sizes).astype(np.int64)
                starts = ends - sizes.astype(np.int64)
                offsets = pa.array(np.append(starts, ends[-1]) * 4, pa.int64())
                ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, offsets.buffers()[1], pa.py_buffer(tokens.tobytes())])
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array(names, mask=named == 0), "start": pa.array(starts + block["place"]),
                                                  "n_tokens": pa.array(sizes.astype(np.int64)), "ids": ids.cast(pa.binary())})

    # One row for each task that wrote files.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = directory.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    parts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    tasks = int(directory.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = directory.join(F.broadcast(parts), "part").withColumn("place", F.col("place") + F.col("before")).drop("part", "before")
    return (blocks.repartition(tasks, "file", "start").sortWithinPartitions("file", "start")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the tokens of every document to files and read them back; each document ends with id 1.

    Without ``tokenizer_file``, the folder in the environment variable
    TOKENIZER_DIR must hold ``word_bpe_49k.json``.
    """
    encoder = WordEncoder(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    folder = new_work_dir(spark, "tokens")
    directory = write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), encoder, folder)
    return read_token_files(directory, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
