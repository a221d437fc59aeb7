"""BPE encoding and decoding by way of a table of distinct words.

Natural text repeats its words, and the tokenizers handled here never merge across
white space. So the texts are split into words, every distinct word is encoded once,
and the ids come back to each place where the word stands. The word table grows with
the vocabulary, not with the text, and texts are never shuffled. Decoding looks up
the piece of each id.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from metaforge.llm import textscan
from metaforge.llm.hash_table import HashTable, by_shard, save_arrays, shard_bits, write_files
from metaforge.llm.storage import new_location

LOOKUP_BYTES = 1 << 20
DECODED_ROWS = 1000
#: A task that has listed so many words starts anew, and may list some again.
SEEN_WORDS = 1 << 19


def load_tokenizer(path: str) -> str:
    """The definition of a tokenizer file, without truncation and padding."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer.to_str()


def _distinct_words(text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)
        for batch in batches:
            if len(seen) > SEEN_WORDS:
                seen = seen[:0]
            for block in textscan.text_blocks(batch.column(text_col)):
                starts, ends, _ = block.words()
                keys, first = np.unique(block.word_hashes(starts, ends), return_index=True)
                new = ~np.isin(keys, seen, assume_unique=True)
                seen = np.concatenate([seen, keys[new]])
                data, first = block.data.tobytes(), first[new]
                words = [data[a:b].decode() for a, b in
                         zip(starts[first].tolist(), ends[first].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[new].view(np.int64)), pa.array(words, pa.string())],
                    ["key", "word"])
    return run


def _encode_words(definition: str, folder: str, bits: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(definition)
        seen, lengths, ids = [np.zeros(0, np.uint64)], [], []
        for batch in batches:
            keys, first = np.unique(batch.column(0).to_numpy().view(np.uint64), return_index=True)
            new = ~np.isin(keys, np.concatenate(seen), assume_unique=True)
            if new.any():
                seen.append(keys[new])
                found = [e.ids for e in tokenizer.encode_batch(
                    batch.column(1).take(pa.array(first[new])).to_pylist(),
                    add_special_tokens=False)]
                lengths.append(np.fromiter(map(len, found), np.int64, len(found)))
                ids.append(np.fromiter((i for word in found for i in word), np.uint32))
        keys = np.concatenate(seen)
        if not len(keys):
            return
        order = np.argsort(keys)
        length, flat = np.concatenate(lengths), np.concatenate(ids)
        begin = np.cumsum(length) - length
        keys, length = keys[order], length[order]
        file = save_arrays(folder, {"keys": keys, "begins": np.cumsum(length) - length,
                                    "lengths": length, "ids": flat[ragged(begin[order], length)]})
        yield int(keys[0] >> np.uint64(64 - bits)), int(keys[-1] >> np.uint64(64 - bits)), file
    return write


def ragged(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the runs that start at ``begins`` and have ``lengths``."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - ends + lengths, lengths)


def encode_texts(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Replace the text by ``token_ids``: its ids as little-endian 32-bit integers in one binary.

    Gives what the tokenizer gives for the whole text without added special tokens.
    NULL and empty texts have no ids. The tokenizer must not merge across white
    space, which holds for vocabularies with word ends. All other columns stay; one
    named ``token_ids`` is replaced.
    """
    spark, definition = docs.sparkSession, load_tokenizer(tokenizer_path)
    docs = docs.drop("token_ids")
    bits, folder = shard_bits(spark), new_location(spark, "word-ids")
    words = docs.select(text_col).mapInArrow(_distinct_words(text_col), "key long, word string")
    files = write_files(by_shard(words, "key", bits), _encode_words(definition, folder, bits))
    kept = [f for f in docs.schema.fields if f.name != text_col]
    schema = T.StructType([*kept, T.StructField("token_ids", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = HashTable(files, bits)
        for block, rows in textscan.text_batches(batches, text_col, LOOKUP_BYTES):
            yield pa.RecordBatch.from_arrays(
                [rows.column(f.name) for f in kept]
                + [pa.array(_packed_ids(block, table), pa.binary())], schema.names)

    return docs.mapInArrow(run, schema)


def _packed_ids(block: textscan.Block, table: HashTable) -> list[bytes]:
    starts, ends, first_word = block.words()
    keys, place = np.unique(block.word_hashes(starts, ends), return_inverse=True)
    lengths, ids = np.zeros(len(keys), np.int64), [np.zeros(0, np.uint32)]
    for part, arrays in table.shards(keys):
        at = np.searchsorted(arrays["keys"], keys[part])
        lengths[part] = arrays["lengths"][at]
        ids.append(arrays["ids"][ragged(arrays["begins"][at], lengths[part])])
    begins, counts = np.cumsum(lengths) - lengths, lengths[place]
    data = np.concatenate(ids).astype("<u4")[ragged(begins[place], counts)].tobytes()
    cuts = (4 * np.concatenate([[0], np.cumsum(counts)])[first_word]).tolist()
    return [data[a:b] for a, b in zip(cuts[:-1], cuts[1:])]


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``: the pieces of ``token_ids``, special ones included, joined by a space.

    That is the decoding of a tokenizer whose definition names no decoder. NULL ids
    give an empty text; a column named ``decoded`` is replaced.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    if tokenizer.decoder is not None:
        raise ValueError("tokenizers with a decoder of their own are not supported")
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    encoded = encoded.drop("decoded")
    names = encoded.columns
    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = np.empty(max(vocabulary.values()) + 1, object)
        for piece, number in vocabulary.items():
            pieces[number] = piece
        parts = (batch.slice(at, DECODED_ROWS) for batch in batches
                 for at in range(0, batch.num_rows, DECODED_ROWS))
        for part in parts:
            texts = [" ".join(pieces[np.frombuffer(ids.as_py() or b"", "<u4")])
                     for ids in part.column(names.index("token_ids"))]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(texts, pa.string())], schema.names)

    return encoded.mapInArrow(run, schema)


def tokenize_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of their decoding."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return decode_ids(encode_texts(docs, path), path).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
