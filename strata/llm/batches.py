"""Python work on text columns, one Arrow batch at a time.

Operators here spend most of their time on words, and a corpus repeats most
of its words. `WordCache` therefore looks every distinct word up once per
worker and assembles each text's result by joining the stored bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Turns the UTF-8 texts of a batch (None for null) into one list for each result field.
BatchFunction = Callable[[list[bytes | None]], list]

#: Rows of a batch that are Python objects at the same time; a whole batch of long texts would take too much memory.
SLICE_ROWS = 1000


def text_column(text: Column, fields: str, start: Callable[[], BatchFunction]) -> Column:
    """A struct column computed in Python from a text column.

    ``start`` runs once per task, so a model is opened once. The other columns
    of the row stay in the JVM, and the result is never computed twice for a
    filter, because the function is marked as non-deterministic.
    """
    schema = T._parse_datatype_string(fields)
    arrow = to_arrow_type(schema)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = start()
        for batch in batches:
            done = []
            for at in range(0, max(len(batch), 1), SLICE_ROWS):
                columns = work(batch.slice(at, SLICE_ROWS).cast(pa.large_binary()).to_pylist())
                arrays = [pa.array(c, type=arrow.field(i).type) for i, c in enumerate(columns)]
                done.append(pa.StructArray.from_arrays(arrays, fields=list(arrow)))
            yield pa.concat_arrays(done)

    return F.arrow_udf(run, schema).asNondeterministic()(text)


class WordCache:
    """Bytes for each white-space separated word, learned in bulk when first seen.

    ``learn`` gets the unseen words of a batch and returns their values. When
    ``limit`` words are held, the cache starts afresh, so its memory is bounded;
    results never depend on what it holds.
    """

    def __init__(self, learn: Callable[[list[bytes]], list[bytes]], limit: int = 400_000):
        self._learn, self._limit = learn, limit
        self._known: dict[bytes, bytes] = {}

    def joined(self, texts: list[bytes | None], chunk: int = 2_000_000) -> Iterator[bytes]:
        """For each text, the values of its words in order; nothing for null or blank texts.

        Texts are taken in groups of about ``chunk`` bytes, which bounds the
        words held at once.
        """
        group, size = [], 0
        for text in texts:
            group.append(text or b"")
            size += len(group[-1])
            if size >= chunk:
                yield from self._group(group)
                group, size = [], 0
        yield from self._group(group)

    def _group(self, texts: list[bytes]) -> Iterator[bytes]:
        words = [t.split() for t in texts]  # bytes split at ASCII white space only
        unseen = list(set().union(*words).difference(self._known))
        if len(self._known) + len(unseen) > self._limit and self._known:
            self._known = {}
            unseen = list(set().union(*words))
        if unseen:
            self._known.update(zip(unseen, self._learn(unseen)))
        known = self._known
        for w in words:
            yield b"".join([known[x] for x in w])
