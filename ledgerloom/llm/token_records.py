"""Write tokenized documents as length-delimited binary records, and read them in any order.

Each record frames the token ids of one document as TFRecord files do: the length in
bytes (64 bits), its masked CRC-32C, the ids, and their masked CRC-32C, all little-endian.
Ids take two bytes each if the vocabulary allows it, otherwise four.

An index beside the files says where each document's record starts, so that documents can
be read in a shuffled order.  Spark commits the index, and with it only the files of tasks
that succeeded: what a lost executor leaves behind is in no index and is never read.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm import rolling
from ledgerloom.llm.scratch import Scratch
from ledgerloom.session import join_path
from ledgerloom.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
FILE_BYTES = 64 << 20           # text that goes to one file
ENCODE_BYTES = 4 << 20          # text that is tokenized at once
KNOWN_PIECES = 2_000_000        # different words whose ids a task remembers
READ_BYTES = 8 << 20
CRC_POLYNOMIAL = 0x82F63B78     # CRC-32C (Castagnoli), bits reversed
MASK_DELTA = 0xA282EAD8         # added to the rotated checksum
CHUNK = 256                     # bytes of one checksum step
HEAD, TAIL = 12, 4              # bytes before and after the ids
INDEX_ROWS = "doc_id long, file string, file_no int, offset long, bytes long, ids_before long"
WORD = r"^ ?[!-~\x{C0}-\x{7FF}]+$"
TWO_BYTES = np.zeros(256, bool)         # first bytes of the characters U+00C0 to U+07FF, none of them blank
TWO_BYTES[0xC3:0xE0] = True
VISIBLE = TWO_BYTES.copy()
VISIBLE[0x21:0x7F] = True
LETTERS, MARKS = np.zeros((2, 256), bool)
LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
MARKS[list(b".,;:!?")] = True


@lru_cache(1)
def _crc_tables() -> np.ndarray:
    """Tables that carry a CRC over 2**k zero bytes: [k, byte of the CRC, its value]."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = step >> np.uint32(1) ^ (step & np.uint32(1)) * np.uint32(CRC_POLYNOMIAL)
    value = np.arange(256, dtype=np.uint32)[None, :] << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    tables = [step[value & np.uint32(255)] ^ value >> np.uint32(8)]
    for _ in range(40):
        tables.append(_carry(tables[-1], tables[-1]))
    return np.stack(tables)


def _carry(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    out = table[0][crc & np.uint32(255)]
    for i in range(1, 4):
        out ^= table[i][crc >> np.uint32(8 * i) & np.uint32(255)]
    return out


def masked_checksums(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Masked CRC-32C of each of the byte strings that ``data`` holds one after the other.

    The strings are cut into chunks, whose CRCs are worked out side by side.  CRCs of
    neighbouring chunks then combine into that of both, until each string has one.
    """
    tables, left = _crc_tables(), -(-sizes // CHUNK)
    chunks = np.zeros(left.sum() * CHUNK, np.uint8)
    for end, lo, size in zip(np.cumsum(left) * CHUNK, np.cumsum(sizes) - sizes, sizes, strict=True):
        chunks[end - size:end] = data[lo:lo + size]     # zeros in front do not change a CRC that starts at 0
    pairs = _carry(tables[1], np.arange(1 << 16, dtype=np.uint32))
    crc = np.zeros(left.sum(), np.uint32)
    for word in np.ascontiguousarray(chunks.view("<u2").reshape(-1, CHUNK // 2).T):
        crc = pairs[(crc ^ word) & np.uint32(0xFFFF)] ^ crc >> np.uint32(16)
    for table in tables[CHUNK.bit_length() - 1:]:
        if left.max(initial=0) <= 1:
            break
        even = np.zeros((left + (left & 1)).sum(), np.uint32)
        start = np.cumsum(left + (left & 1)) - left
        even[np.arange(len(crc)) + np.repeat(start - (np.cumsum(left) - left), left)] = crc
        crc, left = _carry(table, even[::2]) ^ even[1::2], (left + 1) // 2
    out = np.zeros(len(sizes), np.uint32)
    out[left > 0] = crc
    begin = np.full(len(sizes), 0xFFFFFFFF, np.uint32)  # a CRC starts with all bits set
    for k, table in enumerate(tables):
        begin = np.where(sizes >> k & 1, _carry(table, begin), begin)
    out ^= begin ^ np.uint32(0xFFFFFFFF)
    return (out >> np.uint32(15) | out << np.uint32(17)) + np.uint32(MASK_DELTA)


def frame_records(payloads: list[np.ndarray]) -> bytes:
    """The records of some sequences, one after the other."""
    sizes = np.array([p.nbytes for p in payloads], np.int64)
    lengths = sizes.astype("<u8").view(np.uint8)
    heads = masked_checksums(lengths, np.full(len(sizes), 8)).astype("<u4")
    tails = masked_checksums(np.concatenate([p.view(np.uint8) for p in payloads]), sizes).astype("<u4")
    return b"".join(part for i, p in enumerate(payloads)
                    for part in (lengths[8 * i:8 * i + 8].tobytes(), heads[i].tobytes(), p.tobytes(), tails[i].tobytes()))


class Encoder:
    """Token ids of texts, from a byte-level tokenizer that sees each different word once.

    Such a tokenizer always splits before a single space that stands between other
    characters.  Texts are cut there, and the ids of the pieces are kept for the next time.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"      # Spark's tasks share the cores already
        from tokenizers import Tokenizer
        split = json.loads(tokenizer_json)
        before = split["pre_tokenizer"] or {}
        if split["normalizer"] or before.get("type") != "ByteLevel" or before["add_prefix_space"] or not before["use_regex"]:
            raise ValueError("not a byte-level tokenizer that keeps texts as they are")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True        # their names in a text are ordinary text
        self.kind = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._line_feed, = self._encode(["\n"])[0]
        self._forget()

    def _forget(self) -> None:
        self._known, self._ids, self._end = pa.array([], pa.binary()), np.zeros(0, self.kind), np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.kind) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: pa.Array) -> None:
        """Encode new pieces.  Plain words are encoded many at a time, with line feeds between them."""
        pieces = pieces.cast(pa.string())
        is_word = pc.match_substring_regex(pieces, WORD)
        words, rest = pieces.filter(is_word), pieces.filter(pc.invert(is_word))
        bounds = np.append(np.arange(0, len(words), 1000), len(words)).astype(np.int32)
        runs = self._encode([run + "\n" for run in pc.binary_join(pa.ListArray.from_arrays(bounds, words), "\n").to_pylist()])
        others = self._encode(rest.to_pylist())
        ids = np.concatenate([np.zeros(0, self.kind), *runs])
        word_end = np.flatnonzero(ids == self._line_feed)
        counts = [np.diff(word_end, prepend=-1) - 1, np.array([len(o) for o in others], np.int64)]
        self._ids = np.concatenate([self._ids, ids[ids != self._line_feed], *others])
        self._end = np.concatenate([self._end, self._end[-1] + np.cumsum(np.concatenate(counts))])
        self._known = pa.concat_arrays([self._known, words.cast(pa.binary()), rest.cast(pa.binary())])

    def _lookup(self, pieces: pa.Array) -> np.ndarray:
        number = pc.index_in(pieces, value_set=self._known)
        if number.null_count:
            if len(self._known) > KNOWN_PIECES:
                self._forget()
                return self._lookup(pieces)
            self._learn(pieces.filter(number.is_null()).unique())
            number = pc.index_in(pieces, value_set=self._known)
        return number.to_numpy()

    def __call__(self, texts: pa.Array) -> Iterator[list[np.ndarray]]:
        """Runs of id arrays, one per text."""
        for _, data, bounds in rolling.text_blocks(texts, ENCODE_BYTES):
            ids = [self._ids_of(data[lo:hi], np.clip(bounds, lo, hi) - lo) for lo, hi in _ranges(data)]
            yield [np.concatenate(parts) for parts in zip(*ids, strict=True)] if ids else [np.zeros(0, self.kind)] * (len(bounds) - 1)

    def _ids_of(self, data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        is_start = np.zeros(len(data) + 1, bool)
        is_start[_word_breaks(data)] = True
        is_start[bounds] = True
        start = np.flatnonzero(is_start[:-1])
        offsets = np.append(start, len(data)).astype(np.int32)
        number = self._lookup(pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data)]))
        counts = self._end[number + 1] - self._end[number]
        after = np.append(0, np.cumsum(counts))
        ids = self._ids[np.arange(after[-1]) + np.repeat(self._end[number] - after[:-1], counts)]
        cuts = after[np.searchsorted(start, bounds)]
        return [ids[lo:hi] for lo, hi in zip(cuts[:-1], cuts[1:], strict=True)]


def _word_breaks(data: np.ndarray) -> np.ndarray:
    """Places where such a tokenizer splits whatever stands further away.

    They are found before a single space and around a single line feed, if the characters
    beside it are surely not blank, and between an ASCII letter and a punctuation mark.
    """
    at = np.flatnonzero((data[1:-1] == 0x20) | (data[1:-1] == 0x0A)) + 1
    before = data[at - 1]
    ended = VISIBLE[before] & (before < 0x80) | (before >= 0x80) & (before < 0xC0) & TWO_BYTES[data[np.maximum(at - 2, 0)]]
    at = at[ended & VISIBLE[data[at + 1]]]
    marks = np.flatnonzero(LETTERS[data[:-1]] & MARKS[data[1:]]) + 1
    return np.concatenate([at, at[data[at] == 0x0A] + 1, marks])


def _ranges(data: np.ndarray) -> list[tuple[int, int]]:
    """Cut the bytes of very long texts at word breaks."""
    cuts = [0]
    while len(data) - cuts[-1] > 2 * ENCODE_BYTES:
        lo = cuts[-1] + ENCODE_BYTES
        found = next((lo + b[0] for lo in range(lo, len(data), ENCODE_BYTES)
                      if len(b := np.sort(_word_breaks(data[lo:lo + ENCODE_BYTES])))), None)
        if found is None:
            break
        cuts.append(int(found))
    return list(zip(cuts, [*cuts[1:], len(data)], strict=True)) if len(data) else []


def _open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    scheme, _, rest = path.partition(":")
    if scheme == "file" or path.startswith("/"):
        return fs.LocalFileSystem(), path if path.startswith("/") else "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(path)


def write_records(docs: DataFrame, tokenizer_json: str, folder: str, end_id: int = END_ID,
                  file_bytes: int = FILE_BYTES) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) into record files under ``folder``; returns their index.

    The index (doc_id, file, file_no, offset, bytes, ids_before) is written to
    ``folder/index``.  Files and records follow ascending doc_id, NULL first; rows that
    share a doc_id follow their text.  A NULL text is empty and has only the end id.
    ``folder`` must be new and in storage that all executors share.  An empty table
    gives an empty index and no files.
    """
    spark = docs.sparkSession
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = int(total // file_bytes) + 1
    if total > 1 << 20:
        files = max(files, 2 * spark.sparkContext.defaultParallelism)

    def written(batches):
        encode = Encoder(tokenizer_json)
        store, base = _open_store(folder)
        number, out, offset, ids_before = TaskContext.get().partitionId(), None, 0, 0
        name = f"tokens-{number:06d}-{uuid.uuid4().hex[:8]}.tfrecord"
        for batch in batches:
            if out is None:
                store.create_dir(base, recursive=True)
                out = store.open_output_stream(f"{base}/{name}")
            at = 0
            for ids in encode(batch["text"]):
                ids = [np.append(i, encode.kind.type(end_id)) for i in ids]
                out.write(frame_records(ids))
                counts = np.array([len(i) for i in ids])
                sizes = counts * encode.kind.itemsize
                starts = np.cumsum(sizes + HEAD + TAIL) - (sizes + HEAD + TAIL)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, len(ids)), pa.array([name] * len(ids)), pa.array([number] * len(ids), pa.int32()),
                     pa.array(offset + starts), pa.array(sizes), pa.array(ids_before + np.cumsum(counts) - counts)],
                    ["doc_id", "file", "file_no", "offset", "bytes", "ids_before"])
                at += len(ids)
                offset += int((sizes + HEAD + TAIL).sum())
                ids_before += int(counts.sum())
        if out is not None:
            out.close()

    index = join_path(folder, "index")
    (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).repartitionByRange(files, "doc_id")
     .sortWithinPartitions("doc_id", "text").mapInArrow(written, INDEX_ROWS).write.parquet(index))
    return spark.read.parquet(index)


class CorruptRecord(ValueError):
    """A record does not have the length or the checksums that it states."""


def _checked(data: np.ndarray, sizes: np.ndarray, file: str) -> list[np.ndarray]:
    """The payloads of consecutive records, after a check of their frames."""
    ends = np.cumsum(sizes + HEAD + TAIL)
    starts = ends - sizes - TAIL
    if len(data) != ends[-1]:
        raise CorruptRecord(f"{file} ends too early")
    frame = np.stack([data[s - HEAD:s] for s in starts])
    payloads = [data[s:s + n] for s, n in zip(starts, sizes, strict=True)]
    tails = np.stack([data[e - TAIL:e] for e in ends]).view("<u4").ravel()
    heads = masked_checksums(frame[:, :8].ravel(), np.full(len(sizes), 8))
    if (np.any(np.ascontiguousarray(frame[:, :8]).view("<u8").ravel() != sizes)
            or np.any(np.ascontiguousarray(frame[:, 8:]).view("<u4").ravel() != heads)
            or np.any(tails != masked_checksums(np.concatenate(payloads), sizes))):
        raise CorruptRecord(f"a record of {file} is damaged")
    return payloads


def read_records(index: DataFrame, folder: str, id_bytes: int) -> DataFrame:
    """Read the records of ``index`` rows, in their order; adds ``ids``, little-endian 32-bit numbers.

    Any rows of the index in any order will do; records that follow each other in a file are
    read together.  A damaged record raises :class:`CorruptRecord`.
    """
    def read(batches):
        store, base = _open_store(folder)
        name, source = None, None
        for batch in batches:
            file = batch["file"].to_pylist()
            offset, size = (batch[c].to_numpy() for c in ("offset", "bytes"))
            lo = 0
            while lo < len(file):
                if file[lo] != name:
                    name, source = file[lo], store.open_input_file(f"{base}/{file[lo]}")
                hi, after = lo + 1, offset[lo] + size[lo] + HEAD + TAIL
                while hi < len(file) and file[hi] == name and offset[hi] == after and after - offset[lo] < READ_BYTES:
                    after += size[hi] + HEAD + TAIL
                    hi += 1
                data = np.frombuffer(source.read_at(int(after - offset[lo]), int(offset[lo])), np.uint8)
                ids = [p.view(f"<u{id_bytes}").astype("<u4").tobytes() for p in _checked(data, size[lo:hi], name)]
                rows = batch.slice(lo, hi - lo)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(ids, pa.binary())], [*rows.schema.names, "ids"])
                lo = hi

    return index.mapInArrow(read, T.StructType([*index.schema, T.StructField("ids", T.BinaryType())]))


def _ids_before_files(index: DataFrame, id_bytes: int) -> DataFrame:
    """Per file the number of ids in all files before it, added up in two levels."""
    files = (index.groupBy("file_no").agg(F.expr(f"sum(bytes div {id_bytes})").alias("ids"))
             .withColumn("span", F.floor(F.col("file_no") / 4096)))
    spans = files.groupBy("span").agg(F.sum("ids").alias("ids")).select(
        "span", (F.sum("ids").over(Window.orderBy("span")) - F.col("ids")).alias("span_start"))
    in_span = Window.partitionBy("span").orderBy("file_no")
    return files.join(spans, "span").select(
        "file_no", (F.col("span_start") + F.sum("ids").over(in_span) - F.col("ids")).alias("before"))


def tokenized_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token records, and describe each as its file gives it back.

    ``tokenizer_path`` defaults to the byte-level tokenizer in the folder TOKENIZER_DIR.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    with open(path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    folder = join_path(Scratch(spark).root, "tokens")
    index = write_records(read_table(spark, tables_dir, "documents"), tokenizer_json, folder)
    id_bytes = Encoder(tokenizer_json).kind.itemsize
    placed = index.join(_ids_before_files(index, id_bytes), "file_no").withColumn("start", F.col("before") + F.col("ids_before"))
    return (read_records(placed.repartition("file").sortWithinPartitions("file", "offset"), folder, id_bytes)
            .select("doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")))
