"""Documents as token ids in flat binary files, for training that maps them into memory.

A folder of token files holds, for each part of the corpus in ascending order
of document ids:

* ``*.ids``: the token ids of all its documents, end to end, as little-endian
  unsigned integers of 16 bits if the vocabulary allows, else 32;
* ``*.docs``: per document two little-endian signed 64-bit integers: its id, and
  where it starts among the ids of its part;
* a row in the Parquet table ``parts``: the files' name, how much they hold, the
  ``width`` of an id in bytes, and ``base``, the number of ids in all parts before it.

Only parts in that table count, so what a failed or repeated task left is never read.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingkit.llm.words import passes
from filingkit.session import ship_package, stored

DOCUMENT = np.dtype([("doc", "<i8"), ("start", "<i8")])
# Text bytes encoded at once: the more, the fewer words are looked up twice.
PASS_BYTES = 4 * 1024 * 1024
# Words whose ids a task remembers, and bytes of ids in one batch read back.
KNOWN_WORDS = 1_000_000
READ_BYTES = 16 * 1024 * 1024


class WordEncoder:
    """Ids of texts by a tokenizer that drops white space and looks at each
    word, and at what follows its letters, alone; each of these is encoded once."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        found = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        sizes = np.bincount(np.array(found.word_ids, np.int64), minlength=len(words))
        self.slots.update(zip(words, range(len(self.slots), len(self.slots) + len(words))))
        self.ids = np.concatenate((self.ids, np.array(found.ids, np.uint32)))
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(sizes)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each has."""
        split = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, "([a-z])([.,])", r"\1 \2"))
        words = split.flatten().dictionary_encode()
        if len(self.slots) > KNOWN_WORDS:
            self._forget()
        distinct = words.dictionary.to_pylist()
        if new := [word for word in distinct if word not in self.slots]:
            self._learn(new)
        slot = np.array([self.slots[word] for word in distinct], np.int64)[words.indices.to_numpy()]
        sizes = self.ends[slot + 1] - self.ends[slot]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        at = np.arange(ends[-1]) + np.repeat(self.ends[slot] - ends[:-1], sizes)
        first = np.concatenate(([0], np.cumsum(pc.list_value_length(split).to_numpy())))
        return self.ids[at], np.diff(ends[first])


class TextEncoder:
    """Ids of texts by any tokenizer, each text encoded as a whole."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self.tokenizer.encode_batch(texts.to_pylist(), add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], np.uint32), np.array([len(ids) for ids in found], np.int64)


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer: str, by_word: bool) -> WordEncoder | TextEncoder:
    """One per Python worker, so that later tasks know the words of earlier ones."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark keeps the cores busy
    return (WordEncoder if by_word else TextEncoder)(Tokenizer.from_str(tokenizer))


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, by_word: bool = False,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Writes the token ids of ``docs``, each document followed by ``end_id``.

    ``tokenizer_file`` is a JSON file of the tokenizers library, read here and
    sent to the tasks.  ``by_word`` is faster, and right for tokenizers that drop
    white space and never join letters with white space or punctuation.  A null text is empty: only
    its end is written.  Documents without an id come first; those that share
    one follow each other in an order that their texts alone decide."""
    from tokenizers import Tokenizer

    ship_package(docs.sparkSession)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    width = 2 if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else 4
    tokenizer = tokenizer.to_str()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, name, files, n_docs, n_ids, n_null = TaskContext.get().partitionId(), "", (), 0, 0, 0
        for batch in passes(batches, "text", PASS_BYTES):
            if not files:
                name = f"{part:07d}-{TaskContext.get().taskAttemptId()}"
                system, folder = FileSystem.from_uri(path)
                system.create_dir(folder)
                files = tuple(system.open_output_stream(f"{folder}/{name}.{kind}") for kind in ("ids", "docs"))
            ids, sizes = _encoder(tokenizer, by_word).encode(batch.column("text"))
            ends = np.cumsum(sizes)
            ids = np.insert(ids, ends, end_id).astype(f"<u{width}")
            rows = np.empty(len(sizes), DOCUMENT)
            rows["doc"] = batch.column("id").fill_null(0).to_numpy()
            rows["start"] = n_ids + ends - sizes + np.arange(len(sizes))
            files[0].write(ids.tobytes())
            files[1].write(rows.tobytes())
            n_docs, n_ids, n_null = n_docs + len(rows), n_ids + len(ids), n_null + batch.column("id").null_count
        for file in files:
            file.close()
        if files:
            yield pa.RecordBatch.from_pylist([{"part": part, "name": name, "n_docs": n_docs, "width": width, "n_ids": n_ids, "n_null": n_null}])

    # The row number spreads rows that repeat both id and text.
    given = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row"))
    ordered = given.repartitionByRange("id", F.xxhash64("text"), "row").sortWithinPartitions("id", F.xxhash64("text"), "row").select("id", "text")
    written = stored(ordered.mapInArrow(write, "part long, name string, n_docs long, width long, n_ids long, n_null long"), f"{path}/written")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    written.withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0))).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before
    it) and its token ids, ``ids``, as little-endian unsigned 32-bit integers."""
    ship_package(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = FileSystem.from_uri(path)
        if isinstance(system, LocalFileSystem):
            system = LocalFileSystem(use_mmap=True)
        for part in (row for batch in batches for row in batch.to_pylist()):
            with system.open_input_file(f"{folder}/{part['name']}.docs") as docs, system.open_input_file(f"{folder}/{part['name']}.ids") as ids:
                rows, width = np.frombuffer(docs.read_buffer(), DOCUMENT), part["width"]
                starts = np.append(rows["start"], part["n_ids"])
                begin = 0
                while begin < len(rows):
                    end = max(begin + 1, int(np.searchsorted(starts, starts[begin] + READ_BYTES // 4, "right")) - 1)
                    data = ids.read_at(width * int(starts[end] - starts[begin]), width * int(starts[begin]))
                    data = np.frombuffer(data, f"<u{width}").astype("<u4")
                    offsets = (4 * (starts[begin:end + 1] - starts[begin])).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(rows["doc"][begin:end], mask=np.arange(begin, end) < part["n_null"]), pa.array(part["base"] + starts[begin:end]),
                        pa.Array.from_buffers(pa.binary(), end - begin, [None, pa.py_buffer(offsets), pa.py_buffer(data)])], ["doc_id", "start", "ids"])
                    begin = end

    parts = spark.read.parquet(f"{path}/parts")
    return parts.repartition(max(1, parts.count())).mapInArrow(read, "doc_id long, start long, ids binary")
