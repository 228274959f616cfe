"""Fill-in-the-middle rearrangement of texts for language-model training.

A text is cut into a prefix, a middle and a suffix at line ends, and the parts
are put in another order behind sentinels, so that a model learns to write the
middle last. Texts are handled as piece tables: descriptors over byte buffers
that never change. Cutting splits descriptors and rearranging permutes them, so
no text is copied until somebody asks for it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN = "plain"
#: For each form, the sentinels in their order, each with the part of the text (0 to 2) that follows it.
FORMS = {"psm": ((PREFIX, 0), (SUFFIX, 2), (MIDDLE, 1)),
         "spm": ((SUFFIX, 2), (PREFIX, 0), (MIDDLE, 1))}


@dataclass(frozen=True)
class Pieces:
    """A text as descriptors ``(buffer, start, stop)``, counted in bytes."""
    table: tuple[tuple[bytes, int, int], ...]

    @classmethod
    def of(cls, buffer: bytes) -> Pieces:
        return cls(((buffer, 0, len(buffer)),))

    @classmethod
    def joined(cls, parts: Iterable[Pieces]) -> Pieces:
        return cls(tuple(piece for part in parts for piece in part.table))

    def cut(self, *places: int) -> list[Pieces]:
        """The text in parts that end at these ascending places; the last part is the rest."""
        parts: list[list[tuple[bytes, int, int]]] = [[]]
        ends, at = list(places), 0
        for buffer, start, stop in self.table:
            while ends and at + stop - start >= ends[0]:
                middle = start + ends.pop(0) - at
                parts[-1].append((buffer, start, middle))
                parts.append([])
                at, start = at + middle - start, middle
            parts[-1].append((buffer, start, stop))
            at += stop - start
        return [Pieces(tuple(p for p in part if p[1] < p[2])) for part in parts]

    def views(self) -> Iterator[memoryview]:
        for buffer, start, stop in self.table:
            yield memoryview(buffer)[start:stop]

    def characters(self) -> int:
        """The number of code points: UTF-8 bytes that do not continue one."""
        return sum(int(np.count_nonzero(np.frombuffer(v, np.uint8) & 0xC0 != 0x80)) for v in self.views())

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for view in self.views():
            digest.update(view)
        return digest.hexdigest()

    def text(self) -> bytes:
        return b"".join(self.views())


def arrange(text: bytes, form: str, first: int, second: int) -> tuple[Pieces, list[Pieces]]:
    """The rearranged text, and its prefix, middle and suffix, cut at two byte positions."""
    parts = Pieces.of(text).cut(first, second)
    return Pieces.joined(p for mark, part in FORMS[form] for p in (Pieces.of(mark), parts[part])), parts


def restore(output: bytes, form: str) -> Pieces:
    """The original text of a rearranged one.

    A text with a sentinel of its own is never rearranged, so each sentinel is
    found exactly once.
    """
    if form == PLAIN:
        return Pieces.of(output)
    marks = FORMS[form]
    starts = [output.index(mark) for mark, _ in marks]
    cuts = [place for start, (mark, _) in zip(starts, marks) for place in (start, start + len(mark))]
    pieces = Pieces.of(output).cut(*cuts)[2::2]
    order = [part for _, part in marks]
    return Pieces.joined(pieces[order.index(part)] for part in range(3))


def line_ends(text: bytes) -> np.ndarray:
    """The byte positions at which the text can be cut: its start and the end of each line."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == ord("\n")) + 1
    rest = [len(text)] if text and not text.endswith(b"\n") else []
    return np.concatenate([[0], ends, rest]).astype(np.int64)


def draws(doc_id: str, seed: int) -> list[int]:
    """Four numbers below 2^32 that depend on the id and the seed alone."""
    digits = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    return [int(digits[i:i + 8], 16) for i in range(0, 32, 8)]


def fill_middle(id_col: str = "doc_id", text: str = "text", percent: int = 100, suffix_first: int = 50,
                seed: int = 7, fields: str = "output string",
                give: Callable[[Pieces, str], tuple] = lambda output, form: (output.text().decode(),)) -> Column:
    """A struct column: ``n`` lines, ``form``, ``prefix_chars``, ``middle_chars`` and what ``give`` returns.

    ``percent`` of the texts are rearranged, and of these ``suffix_first`` percent
    take the form 'spm' (suffix, prefix, middle) and the others 'psm'. Both cuts
    fall on line ends drawn by a hash of the id, so a repeated run gives the same
    result, and rows with equal ids are cut by the same draw; a null id counts as an
    empty one. Empty texts, null ones and texts that contain a sentinel stay as they
    are: their form is 'plain', and the lengths of the parts are null.

    By default the rearranged text is returned as ``output``. ``give`` gets it as
    pieces with its form, and may return other ``fields``.
    """
    schema = T._parse_datatype_string(
        f"n bigint, form string, prefix_chars bigint, middle_chars bigint, {fields}")
    arrow = to_arrow_type(schema)

    def one(doc_id: str, raw: bytes) -> tuple:
        ends = line_ends(raw)
        n = len(ends) - 1
        a, b, third, fourth = draws(doc_id, seed)
        if not raw or third % 100 >= percent or any(mark in raw for mark in (PREFIX, SUFFIX, MIDDLE)):
            return n, PLAIN, None, None, *give(Pieces.of(raw), PLAIN)
        form = "spm" if fourth % 100 < suffix_first else "psm"
        first, second = sorted((a % (n + 1), b % (n + 1)))
        output, parts = arrange(raw, form, int(ends[first]), int(ends[second]))
        return n, form, parts[0].characters(), parts[1].characters(), *give(output, form)

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for ids, texts in batches:
            rows = [one(i or "", t or b"") for i, t in
                    zip(ids.to_pylist(), texts.cast(pa.large_binary()).to_pylist())]
            columns = list(zip(*rows)) or [[] for _ in arrow]
            yield pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], fields=list(arrow))

    return F.arrow_udf(run, schema).asNondeterministic()(F.col(id_col).cast("string"), F.col(text))


def digests(output: Pieces, form: str) -> tuple[str, str]:
    """SHA-256 of the rearranged text, and of the text that :func:`restore` makes of it."""
    return output.sha256(), restore(output.text(), form).sha256()
