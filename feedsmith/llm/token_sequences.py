"""Token ids of a corpus as equal-length sequences in Arrow stream files.

A file holds two Arrow streams, one after the other.  The first has a row per sequence, with the columns ``ids``
and ``mask`` as fixed-size lists of ``length`` values.  The mask is false where the last sequence of a file is
padded.  All its batches but the last have ``BATCH_SEQUENCES`` rows, so sequence i is found by arithmetic and read
without a copy.  The second stream lists the documents whose ids the sequences hold, in order.

Every file starts a new sequence, and documents run on from one sequence into the next.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsmith.llm.text import documents
from feedsmith.session import stored, work_path

LENGTH = 2048
BATCH_SEQUENCES = 64
END_ID = 1
#: Bytes of text whose ids go to one file, about; a longer document still goes to one file.
FILE_BYTES = 16 << 20
#: Words whose ids a Python worker remembers.
KNOWN_WORDS = 1_000_000
#: Bytes of text encoded at a time.
BLOCK_BYTES = 1 << 22
#: Words or texts encoded at a time, so that few of the tokenizer's results, which are far larger than their ids, are held.
ENCODED_AT_ONCE = 4096
#: Marks the start of every Arrow message.  As the writer's line separator, it stands before all messages but the first.
MESSAGE_START = b"\xff\xff\xff\xff"
STREAM_END = b"\0\0\0\0"

_encoders: dict[tuple[int, bool], Encoder] = {}


class Encoder:
    """Encodes texts to ids, remembering those of common words.

    With ``by_word``, words between white space are encoded one by one.  That gives the ids of the whole text if the
    tokenizer drops white space.  The known words are an Arrow array, which takes far less memory than Python's objects;
    the ids of word i are ``ids[ends[i] : ends[i + 1]]``.
    """

    def __init__(self, definition: str, by_word: bool) -> None:
        # Spark runs a task per core; the tokenizer's own threads would only compete for them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.by_word = by_word
        self.normalizer = None
        if by_word and all(t.special for t in self.tokenizer.get_added_tokens_decoder().values()):
            # Many words are normalized in one call, which takes far less time than a call for each.
            self.normalizer, self.tokenizer.normalizer = self.tokenizer.normalizer, None
        self.known = pa.array([], pa.string())
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _normalized(self, words: list[str]) -> list[str]:
        if self.normalizer is None:
            return words
        joined = " ".join(words)
        if joined.split() == words:
            found = self.normalizer.normalize_str(joined).split(" ")
            if len(found) == len(words):
                return found
        return [self.normalizer.normalize_str(w) for w in words]

    def _encoded(self, texts: list[bytes]) -> list[array]:
        out = []
        for at in range(0, len(texts), ENCODED_AT_ONCE):
            some = self._normalized([t.decode("utf-8", "replace") for t in texts[at : at + ENCODED_AT_ONCE]])
            out += [array("I", e.ids) for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
        return out

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids of each text as unsigned 32-bit integers."""
        if not self.by_word:
            return [np.array(ids, np.uint32) for ids in self._encoded(texts)]
        words = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).view(pa.string()))
        each = words.values.dictionary_encode()
        place = pc.index_in(each.dictionary, value_set=self.known)
        is_new = place.is_null()
        new = each.dictionary.filter(is_new)
        place = place.fill_null(0).to_numpy().astype(np.int64)
        place[is_new.to_numpy(zero_copy_only=False)] = np.arange(len(self.known), len(self.known) + len(new))

        encoded = self._encoded(new.view(pa.binary()).to_pylist())
        ids = np.concatenate([self.ids, np.frombuffer(b"".join(encoded), np.uint32)])
        ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.fromiter(map(len, encoded), np.int64, len(new)))])
        if len(self.known) <= KNOWN_WORDS:
            self.known, self.ids, self.ends = pa.concat_arrays([self.known, new]), ids, ends

        # The ids of all words in a row: each word's stand in ``ids`` at a fixed distance from where they go.
        place = place[each.indices.to_numpy()]
        sizes = ends[place + 1] - ends[place]
        to = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(ends[place] - to[:-1], sizes)
        at += np.arange(len(at))
        return np.split(ids[at], to[words.offsets.to_numpy()][1:-1])


def encoder(definition: str, by_word: bool) -> Encoder:
    """The worker's encoder for a tokenizer definition; it outlives a task."""
    key = zlib.crc32(definition.encode()), by_word
    if key not in _encoders:
        _encoders[key] = Encoder(definition, by_word)
    return _encoders[key]


def text_blocks(text: bytes, by_word: bool) -> Iterator[bytes]:
    """A text in blocks cut before a space, or whole if its white space matters."""
    start = 0
    while by_word and len(text) - start > BLOCK_BYTES:
        cut = text.rfind(b" ", start + 1, start + BLOCK_BYTES)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


def _sequence_schema(length: int, id_type: pa.DataType) -> pa.Schema:
    return pa.schema([("ids", pa.list_(id_type, length)), ("mask", pa.list_(pa.bool_(), length))])


def _batch(ids: np.ndarray, schema: pa.Schema) -> pa.RecordBatch:
    """``ids`` as sequences, the last one padded."""
    length = schema.field("ids").type.list_size
    full = np.zeros(-(-len(ids) // length) * length, schema.field("ids").type.value_type.to_pandas_dtype())
    full[: len(ids)] = ids
    mask = np.arange(len(full)) < len(ids)
    columns = [pa.FixedSizeListArray.from_arrays(pa.array(v), length) for v in (full, mask)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def stream_messages(
    encoded: Iterator[tuple[int | None, Iterable[np.ndarray]]], part: int, length: int, id_type: pa.DataType
) -> Iterator[bytes]:
    """The messages of one file for documents given as their id and blocks of token ids.

    All but the first come without ``MESSAGE_START``, which the writer puts between them.
    """
    schema, size = _sequence_schema(length, id_type), length * BATCH_SEQUENCES
    waiting, held, doc_ids, counts = [], 0, [], []
    for doc_id, blocks in encoded:
        if not doc_ids:
            yield schema.serialize().to_pybytes()
        doc_ids.append(doc_id)
        counts.append(0)
        for block in blocks:
            counts[-1] += len(block)
            waiting.append(block)
            held += len(block)
            if held >= size:
                ids = np.concatenate(waiting)
                for at in range(0, held - size + 1, size):
                    yield _batch(ids[at : at + size], schema).serialize().to_pybytes()[4:]
                waiting, held = [ids[held - held % size :]], held % size
    if not doc_ids:
        return
    if held:
        yield _batch(np.concatenate(waiting), schema).serialize().to_pybytes()[4:]
    yield STREAM_END
    table = pa.record_batch({"doc_id": pa.array(doc_ids, pa.int64()), "n_tokens": pa.array(counts, pa.int64())})
    yield table.schema.with_metadata({"part": str(part)}).serialize().to_pybytes()[4:]
    yield table.serialize().to_pybytes()[4:]
    yield STREAM_END


def write_sequences(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    length: int = LENGTH,
    end_id: int = END_ID,
    by_word: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write the token ids of all texts, each followed by ``end_id``, as files below ``path`` in ascending id order.

    Null and empty texts are just their end id.  Documents without an id come first; equal ids are ordered by a hash of their
    texts.  No documents give no sequences.  Ids take 16 bits where the vocabulary allows it.  See ``Encoder`` for ``by_word``.
    """
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    largest = max(Tokenizer.from_str(definition).get_vocab_size(with_added_tokens=True) - 1, end_id)
    id_type = pa.uint16() if largest < 1 << 16 else pa.uint32()
    end = np.array([end_id], np.uint32)
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
    )
    total = rows.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    ordered = rows.repartitionByRange(total // FILE_BYTES + 1, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))

    def messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(definition, by_word)

        def encoded() -> Iterator[tuple[int | None, Iterable[np.ndarray]]]:
            for b in batches:
                start, held, sizes = 0, 0, pc.binary_length(b.column(1)).to_pylist()
                for i, size in enumerate(sizes, 1):
                    held += size
                    if held >= BLOCK_BYTES or i == len(sizes):
                        part = b.slice(start, i - start)
                        texts = part.column(1).to_pylist()
                        if len(texts) == 1:
                            blocks = (known.encode([t])[0] for t in text_blocks(texts[0], by_word))
                            yield part.column(0)[0].as_py(), chain(blocks, [end])
                        else:
                            for doc_id, ids in zip(part.column(0).to_pylist(), known.encode(texts)):
                                yield doc_id, [ids, end]
                        start, held = i, 0

        for m in stream_messages(encoded(), TaskContext.get().partitionId(), length, id_type):
            yield pa.RecordBatch.from_arrays([pa.array([m], pa.binary())], ["value"])

    # The text writer puts its separator after every row; the one after the last row follows the end of the stream.
    writer = ordered.mapInArrow(messages, "value binary").select(F.col("value").cast("string")).write
    writer.option("lineSep", MESSAGE_START.decode("latin-1")).option("encoding", "ISO-8859-1").text(path)


def open_sequences(source: pa.Buffer | pa.NativeFile) -> tuple[pa.Table, pa.Table]:
    """The sequences and the documents of one file, as tables over the memory of ``source``.

    With ``pyarrow.memory_map(file)`` only the sequences that are looked at are read from disk.
    """
    stream = pa.BufferReader(source) if isinstance(source, pa.Buffer) else source
    with pa.ipc.open_stream(stream) as sequences:
        found = sequences.read_all()
    with pa.ipc.open_stream(stream) as listed:
        return found, listed.read_all()


def sequence(sequences: pa.Table, i: int) -> tuple[np.ndarray, pa.Array]:
    """Ids and mask of the i-th sequence of a file, without a copy."""
    batch, row = divmod(i, BATCH_SEQUENCES)
    ids, mask = (sequences.column(c).chunk(batch) for c in ("ids", "mask"))
    return ids[row].values.to_numpy(), mask[row].values


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in the files below ``path``.

    ``start`` counts the ids of all documents before it, and ``ids_crc32`` is the CRC-32 of its ids as little-endian unsigned
    32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in chain.from_iterable(b.column(0) for b in batches):
            if not len(content.as_buffer()):
                continue
            sequences, listed = open_sequences(content.as_buffer())
            ids = np.concatenate([c.flatten().to_numpy() for c in sequences.column("ids").chunks])
            counts = listed.column("n_tokens").to_numpy()
            ends = np.cumsum(counts)
            crcs = [zlib.crc32(ids[e - n : e].astype("<u4")) for e, n in zip(ends.tolist(), counts.tolist())]
            part = np.full(len(counts), int(listed.schema.metadata[b"part"]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), listed.column("doc_id").combine_chunks(), *map(pa.array, (ends - counts, counts, crcs))],
                ["part", "doc_id", "start", "n_tokens", "ids_crc32"],
            )

    files = spark.read.format("binaryFile").load(path).select("content")
    found = stored(
        files.mapInArrow(read, "part long, doc_id long, start long, n_tokens long, ids_crc32 long"), "token-documents"
    )
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = found.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return found.join(parts, "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token sequences, read the files back, and list where each document's ids stand."""
    path = work_path(spark, "token-sequences")
    write_sequences(documents(spark, data_dir), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_documents(spark, path)
