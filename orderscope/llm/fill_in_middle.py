"""Fill-in-the-middle training texts, assembled by a secondary sort.

A text is cut in two places into a prefix, a middle and a suffix, and written with the middle
last, so that a model learns to fill gaps.  Markers stand before the three parts: the order is
prefix, suffix, middle (``psm``) or suffix, prefix, middle (``spm``).  Other texts stay ``plain``.

No text is put together in memory.  Each is cut into pieces of at most ``PIECE_BYTES``, keyed by
document and place in the output.  One shuffle by document, sorted by place within each partition,
lines the pieces up, and a digest runs over them as they pass.  For the way back, the same
partitions are sorted once more, by the place in the original that the markers tell.

- A null text counts as empty; an empty text, or one that holds a marker, stays plain.
- A null key draws its cuts as an empty one.  Rows with equal keys are cut alike, each by itself;
  repeated rows give as many results.
- Other columns of the table are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.llm.words import WHITE_SPACE

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_ORDER = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
PIECE_BYTES = 16 << 10
PIECES_AT_ONCE = 2_000

_DOCUMENT = "key string, copy long, n long, form string, prefix_chars long, middle_chars long"
_PIECES = f"{_DOCUMENT}, spread long, place long, piece binary"
# The place of a document's own row, before all of its pieces.
_FIRST = -1


def unit_ends(text: bytes) -> np.ndarray:
    """Where each unit ends: a word with the white space before it, or white space at the very end."""
    white = WHITE_SPACE[np.frombuffer(text, np.uint8)]
    ends = np.flatnonzero(white[1:] & ~white[:-1]) + 1
    return np.append(ends, len(text)) if text else ends


def draw(key: str, seed: int, units: int, rate: int, suffix_first: int) -> tuple[str, int, int]:
    """The form and the two cuts (in units) that ``key`` gets, the same each time."""
    drawn = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    first, second, whether, which = (int(drawn[i : i + 8], 16) for i in range(0, 32, 8))
    form = "plain" if whether % 100 >= rate else "spm" if which % 100 < suffix_first else "psm"
    return form, *sorted((first % (units + 1), second % (units + 1)))


def cut_text(key: str, text: bytes, seed: int = 42, rate: int = 50, suffix_first: int = 80) -> tuple[int, str, list[bytes]]:
    """Number of units, form, and the parts of the output (six, with the markers, unless it is plain)."""
    ends = unit_ends(text)
    form, first, second = draw(key, seed, len(ends), rate, suffix_first)
    if not text or form == "plain" or any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE)):
        return len(ends), "plain", [text]
    a, b = (int(ends[cut - 1]) if cut else 0 for cut in (first, second))
    before, middle, after = [PREFIX, text[:a]], [MIDDLE, text[a:b]], [SUFFIX, text[b:]]
    return len(ends), form, [*before, *after, *middle] if form == "psm" else [*after, *before, *middle]


def _pieces(part: bytes) -> Iterator[bytes]:
    """``part`` in pieces of whole units; only a unit longer than a piece is cut inside."""
    start = 0
    while len(part) - start > PIECE_BYTES:
        ends = unit_ends(part[start : start + PIECE_BYTES])
        end = start + int(ends[-2] if len(ends) > 1 else ends[-1])
        yield part[start:end]
        start = end
    yield part[start:]


def output_pieces(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 42,
                  rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """The transformed texts as pieces, each partition sorted by document and place.

    ``rate`` percent of the texts are transformed, ``suffix_first`` percent of those as ``spm``.
    The pieces of one document (``key, copy``) lie together; written one after the other they are its
    output.  ``n`` counts its units, ``prefix_chars`` and ``middle_chars`` are null for a plain text.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for own, copy, spread, data in zip(*batch.columns):
                    data = data.as_py() or b""
                    n, form, parts = cut_text(own.as_py() or "", data, seed, rate, suffix_first)
                    chars = (None, None) if form == "plain" else tuple(
                        len(parts[parts.index(marker) + 1].decode()) for marker in (PREFIX, MIDDLE))
                    document = (own.as_py(), copy.as_py(), n, form, *chars, spread.as_py())
                    for place, piece in enumerate(piece for part in parts for piece in _pieces(part)):
                        yield *document, place, piece
        return _batches(rows(), _PIECES)

    keyed = docs.select(F.col(key).cast("string").alias("key"), F.monotonically_increasing_id().alias("copy"),
                        F.xxhash64(text).alias("spread"), F.col(text).cast("binary").alias("text"))
    # Documents are spread by content, not by ``copy``: a task that runs again sends each row where it went before.
    return keyed.mapInArrow(cut, _PIECES).repartition("key", "spread").drop("spread").sortWithinPartitions("copy", "place")


def _batches(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """``rows`` as record batches of a bounded number of pieces."""
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    names, types = zip(*(field.split() for field in schema.split(", ")))
    for some in batched(rows, PIECES_AT_ONCE):
        yield pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, kind in zip(zip(*some), types)], list(names))


def _passing(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[tuple[int, bytes]]]]:
    """Each document's own columns, with its pieces as ``place, piece`` in the order they arrive."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for document, own in groupby(rows, key=lambda row: row[:-2]):
        yield document, (row[-2:] for row in own)


def output_texts(pieces: DataFrame) -> DataFrame:
    """The pieces of ``output_pieces`` put together: ``key, form, text``, for writers that want whole texts."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((d[0], d[3], b"".join(piece for _, piece in own).decode()) for d, own in _passing(batches))
        for row in rows:
            yield from _batches(iter([row]), schema)

    schema = "key string, form string, text string"
    return pieces.mapInArrow(join, schema)


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Per document: its cuts and the SHA-256 of its output and of the text restored from that output.

    The restored text is made from the output alone: the markers that pass tell which part follows.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for document, own in _passing(batches):
                total, part, marked = hashlib.sha256(), 0, document[3] != "plain"
                for place, piece in own:
                    total.update(piece)
                    if marked and piece in _ORDER:
                        part = _ORDER[piece]
                    else:
                        yield *document, part << 48 | place, piece
                yield *document, _FIRST, total.hexdigest().encode()
        return _batches(rows(), f"{_DOCUMENT}, place long, piece binary")

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for document, own in _passing(batches):
                (_, output), total = next(own), hashlib.sha256()
                for _, piece in own:
                    total.update(piece)
                yield *document, output.decode(), total.hexdigest()
        return _batches(rows(), schema)

    schema = f"{_DOCUMENT}, output_sha256 string, restored_sha256 string"
    passed = pieces.mapInArrow(digest, f"{_DOCUMENT}, place long, piece binary")
    return passed.sortWithinPartitions("copy", "place").mapInArrow(restore, schema).drop("copy")
