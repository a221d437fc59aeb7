"""Counts of words, symbols and repetition for each text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from metaforge.llm import textscan

COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
WINDOW = 8
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the keys that occur again, and of those equal to an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, any_copy = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    any_copy[order[:-1][same]] = True
    return any_copy | later, later


def _counts(block: textscan.Block) -> dict[str, np.ndarray]:
    data, offsets, rows = block.data, block.offsets, block.rows
    starts, ends, first_word = block.words()

    def per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])

    solid = np.zeros(len(data) + 1, np.int64)
    np.cumsum(~textscan.is_space(data), out=solid[1:])
    # Lines end at a line feed or at the end of their text.
    feeds = np.flatnonzero(data == 10)
    line_ends = np.sort(np.concatenate([feeds, offsets[1:]]), kind="stable")
    line_text = np.searchsorted(offsets[1:], np.concatenate([feeds, []]), side="right")
    line_text = np.sort(np.concatenate([line_text, np.arange(rows)]), kind="stable").astype(np.int64)
    line_starts = np.empty_like(line_ends)
    new_text = np.ones(len(line_ends), bool)
    new_text[1:] = line_text[1:] != line_text[:-1]
    line_starts[1:] = line_ends[:-1] + 1
    line_starts[new_text] = offsets[:-1]
    worded = solid[line_ends] > solid[line_starts]
    line_starts, line_ends, line_text = line_starts[worded], line_ends[worded], line_text[worded]
    line_keys = textscan.run_hashes(textscan.byte_values(data), line_starts, line_ends)
    line_again = _repeated(line_keys ^ textscan.mixed(line_text.astype(np.uint64)))[1]

    begins = textscan.windows(first_word, WINDOW)
    word_text = np.repeat(np.arange(rows, dtype=np.uint64), np.diff(first_word))
    words = block.word_hashes(starts, ends)
    keys = textscan.run_hashes(words, begins, begins + WINDOW) ^ textscan.mixed(word_text[begins])
    twice = begins[_repeated(keys)[0]]
    cover = np.bincount(twice, minlength=len(starts) + WINDOW + 1) - np.bincount(
        twice + WINDOW, minlength=len(starts) + WINDOW + 1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(cover)[:len(starts)] > 0)])
    return {
        "n_words": np.diff(first_word),
        "word_chars": per_text(~textscan.is_space(data) & ((data & 0xC0) != 0x80)),
        "n_symbols": per_text(_SYMBOL[data]),
        "n_lines": np.bincount(line_text, minlength=rows),
        "n_dup_lines": np.bincount(line_text[line_again], minlength=rows),
        "n_repeat_words": np.diff(covered[first_word]),
    }


def with_text_statistics(docs: DataFrame, text_col: str = "text",
                         keep_text: bool = True) -> DataFrame:
    """Add the ``COUNTS`` of each text as bigint columns; columns of these names are replaced.

    Words are runs of characters other than ASCII white space. ``word_chars`` are
    the code points in words, ``n_symbols`` the characters of ``#*$%&|<>``,
    ``n_lines`` the lines with a word, ``n_dup_lines`` those equal to an earlier
    line, ``n_repeat_words`` the words in windows of eight words that the text has
    twice or more. A NULL text has no words and counts of 0.
    """
    docs = docs.drop(*COUNTS)
    kept = [f for f in docs.schema.fields if keep_text or f.name != text_col]
    schema = T.StructType(kept + [T.StructField(c, T.LongType()) for c in COUNTS])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows in textscan.text_batches(batches, text_col):
            found = _counts(block)
            yield pa.RecordBatch.from_arrays(
                [rows.column(f.name) for f in kept]
                + [pa.array(found[c].astype(np.int64)) for c in COUNTS], schema.names)

    return docs.mapInArrow(count, schema)
