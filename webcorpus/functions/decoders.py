"""Arrow-batched Python decoders for sitemaps and JSON leaves, which have no built-in Spark equivalent.

Spark SQL cannot gunzip a column, `from_xml` neither validates the root element nor preserves the order of mixed
children, and no expression traverses JSON of unknown depth in document order. Casting, filtering and aggregation of
the decoded values all happen in Spark.
"""

import gzip
import io
import json
import sys
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, islice
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from pyspark.sql.types import StructType

from webcorpus.functions.basics import ColumnOrName

# Pickle this module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SITEMAP_ROOTS = ("urlset", "sitemapindex")
SITEMAP_ENTRIES = ("url", "sitemap")
SITEMAP_FIELDS = ("loc", "lastmod", "priority")

_CHUNK_CHARS = 1 << 18
_BATCH_ROWS = 10_000
_DECODED_SCHEMA = pa.schema(
    {
        "entry_no": pa.int32(),
        **dict.fromkeys(("problem", "entry_kind", *SITEMAP_FIELDS), pa.string()),
    }
)
_LEAVES_TYPE = pa.list_(
    pa.struct(
        [
            ("path", pa.string()),
            ("value_type", pa.string()),
            ("number_value", pa.float64()),
            ("text_value", pa.string()),
            ("array_length", pa.int32()),
        ]
    )
)


class _NotASitemapError(ValueError):
    """Raised when a document is well-formed XML but does not have a sitemap root element."""


class _SitemapEntryHandler:
    """Collects sitemap entries from parser events without retaining the rest of the document."""

    def __init__(self):
        self.root, self.depth, self.count = "", 0, 0
        self.entry = None
        self.field = None
        self.parts = []
        self.complete = deque()

    def start(self, tag: str, attributes: dict) -> None:
        name, self.depth = tag.rpartition(":")[2], self.depth + 1
        if self.depth == 1:
            self.root = name
        elif self.depth == 2 and name in SITEMAP_ENTRIES:
            self.count += 1
            self.entry = {"entry_no": self.count, "entry_kind": name}
        elif (
            self.depth == 3
            and self.entry
            and name in SITEMAP_FIELDS
            and name not in self.entry
        ):
            self.field, self.parts = name, []

    def text(self, part: str) -> None:
        if self.field:
            self.parts.append(part)

    def end(self, tag: str) -> None:
        if self.depth == 3 and self.field:
            self.entry[self.field], self.field = (
                "".join(self.parts).strip(" \t\r\n"),
                None,
            )
        elif self.depth == 2 and self.entry:
            self.complete.append(self.entry)
            self.entry = None
        self.depth -= 1


def _parse_entries(text: str | None, compressed: bytes | None) -> Iterator[dict]:
    """Decompress and parse in chunks. Undeclared namespace prefixes are allowed; external entities are not loaded."""
    handler = _SitemapEntryHandler()
    parser = expat.ParserCreate()
    parser.StartElementHandler = handler.start
    parser.EndElementHandler = handler.end
    parser.CharacterDataHandler = handler.text
    if text is None:
        chunks = iter(
            partial(
                gzip.open(io.BytesIO(compressed), "rt", encoding="utf-8").read,
                _CHUNK_CHARS,
            ),
            "",
        )
    else:
        chunks = (
            text[start : start + _CHUNK_CHARS]
            for start in range(0, len(text), _CHUNK_CHARS)
        )
    for chunk in chain(chunks, [""]):
        parser.Parse(chunk, not chunk)
        while handler.complete:
            yield handler.complete.popleft()
    if handler.root not in SITEMAP_ROOTS:
        raise _NotASitemapError


def _sitemap_rows(text: str | None, compressed: bytes | None) -> Iterable[dict]:
    """Return a status row followed by the entries. A sitemap too large to buffer is validated first, then reparsed."""
    if text is None and compressed is None:
        return [{"problem": "no body"}]
    try:
        entries = _parse_entries(text, compressed)
        buffered = list(islice(entries, _BATCH_ROWS))
        overflow = deque(entries, maxlen=1)
    except (OSError, EOFError, zlib.error, UnicodeError):
        return [{"problem": "not gzip-compressed UTF-8"}]
    except expat.ExpatError:
        return [{"problem": "malformed XML"}]
    except _NotASitemapError:
        return [{"problem": "not a sitemap"}]
    return chain([{}], _parse_entries(text, compressed) if overflow else buffered)


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        documents = (
            (text.as_py(), compressed.as_py())
            for text, compressed in zip(batch["body"], batch["body_gz"])
        )
        rows = (
            (index, row)
            for index, document in enumerate(documents)
            for row in _sitemap_rows(*document)
        )
        while chunk := list(islice(rows, _BATCH_ROWS)):
            passthrough = batch.drop_columns(["body", "body_gz"]).take(
                [index for index, _ in chunk]
            )
            decoded = pa.RecordBatch.from_pylist(
                [row for _, row in chunk], _DECODED_SCHEMA
            )
            yield pa.record_batch(
                [*passthrough.columns, *decoded.columns],
                [*passthrough.column_names, *_DECODED_SCHEMA.names],
            )


def decode_sitemaps(documents_df: DataFrame) -> DataFrame:
    """Explode each plain `body` or gzip-compressed `body_gz` into rows, passing through the other columns.

    Each document produces a status row with a null `entry_no` and any error in `problem`. Valid documents also produce
    one row per entry. A task holds one decompressed chunk and one batch of entries at a time, regardless of the
    document's decompressed size.
    """
    schema = StructType(
        [
            *documents_df.drop("body", "body_gz").schema,
            *from_arrow_schema(_DECODED_SCHEMA),
        ]
    )
    return documents_df.mapInArrow(_decode_batches, schema)


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _sanitize_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON escapes can produce but UTF-8 cannot encode."""
    return text if text.isascii() else text.encode(errors="replace").decode()


def _make_leaf_row(path: str, value: object) -> tuple:
    if isinstance(value, float):
        return path, "number", value, None, None
    if isinstance(value, str):
        return path, "string", None, _sanitize_surrogates(value), None
    if isinstance(value, bool):
        return path, "boolean", None, str(value).lower(), None
    if isinstance(value, list):
        return path, "array", None, None, len(value)
    return path, "null", None, None, None


def _extract_leaves(text: str | None) -> list[tuple] | None:
    """Flatten a JSON object into leaf rows. Objects are parsed as tuples of pairs to keep order and duplicate keys."""
    try:
        document = json.loads(
            text or "",
            object_pairs_hook=tuple,
            parse_int=float,
            parse_constant=_reject_constant,
        )
    except (ValueError, RecursionError):
        return None
    if not isinstance(document, tuple):
        return None
    leaves, stack = {}, list(reversed(document))
    while stack:
        path, value = stack.pop()
        if isinstance(value, tuple):
            stack.extend((f"{path}.{key}", member) for key, member in reversed(value))
        else:
            leaves[_sanitize_surrogates(path)] = value
    return [_make_leaf_row(path, value) for path, value in leaves.items()]


def json_leaves(text: ColumnOrName) -> Column:
    """Flatten a JSON object into leaf values with dotted paths. Return null if the text is not a well-formed object.

    Arrays are treated as leaves. For duplicate paths, the last value is kept.
    """

    @arrow_udf(from_arrow_type(_LEAVES_TYPE))
    def leaves(texts: pa.Array) -> pa.Array:
        return pa.array(map(_extract_leaves, texts.to_pylist()), _LEAVES_TYPE)

    return leaves(text)
