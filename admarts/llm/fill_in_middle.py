"""Texts rearranged for fill-in-the-middle training, and rebuilt from it.

A text is a run of units: words of A to Z, and single other characters. One
full match of the repeated unit remembers where every repetition ended, which
gives the number of units and both cuts. The part between the cuts, the
middle, moves to the end, where a model learns to write it from what stood
before and behind it.

Numbers derived from a seed and ``doc_id`` choose cuts and forms, so a document
is always cut the same way; repeated rows give repeated results, and rows
without a ``doc_id`` share one choice. NULL texts count as empty. Empty texts
and those that hold a marker stay as they are (``plain``). An empty table gives
an empty one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

from admarts.llm.batches import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Possessive, so that a long text leaves no states to go back to.
UNITS = regex.compile(r"([^A-Za-z]|[A-Za-z]++)*+")


def numbers_for(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers of 32 bits that depend on the seed and the document alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def rearrange(text: str, chosen: list[int], plain_percent: int, suffix_first_percent: int) -> tuple[int, str, int | None, int | None, str]:
    """The number of units, the form, the lengths of prefix and middle, and the new text."""
    ends = UNITS.fullmatch(text).ends(1)
    n = len(ends)
    if not n or chosen[2] % 100 >= 100 - plain_percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    first, second = (ends[cut - 1] if cut else 0 for cut in sorted(x % (n + 1) for x in chosen[:2]))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if chosen[3] % 100 < suffix_first_percent:
        return n, "spm", first, len(middle), SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    return n, "psm", first, len(middle), PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle


def fill_in_middle(docs: DataFrame, *keep: Column, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """doc_id, the columns of ``keep``, n, form, prefix_chars, middle_chars, output of every row.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``;
    the lengths are in code points and NULL for ``plain``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [rearrange(text, numbers_for(doc_id, seed), plain_percent, suffix_first_percent)
                     for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            made = [pa.array(values, kind) for values, kind in zip(zip(*found), kinds)] if found else [pa.array([], kind) for kind in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0), *batch.columns[2:], *made], names)

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *keep)
    schema = StructType([f for i, f in enumerate(columns.schema) if i != 1])
    schema = schema.add("n", "long").add("form", "string").add("prefix_chars", "long").add("middle_chars", "long").add("output", "string")
    kinds, names = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.large_string()], schema.names
    return columns.mapInArrow(cut, schema)


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that ``fill_in_middle`` was given, from its output and form alone."""
    order = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
    text = F.col(output)
    result = F.when(F.col(form) == "plain", text)
    for name, (first, second, third) in order.items():
        cut, end = F.instr(text, second), F.instr(text, third)
        one = F.substr(text, F.lit(len(first) + 1), cut - len(first) - 1)
        two = F.substr(text, cut + len(second), end - cut - len(second))
        three = F.substr(text, end + len(third))
        parts = (one, three, two) if name == "psm" else (two, three, one)
        result = result.when(F.col(form) == name, F.concat(*parts))
    return result
