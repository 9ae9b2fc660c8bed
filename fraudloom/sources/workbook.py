"""Read the first sheet of many XLSX workbooks into one DataFrame, parsing on the executors."""

import posixpath
import sys
import zlib
from collections.abc import Iterable, Iterator
from decimal import Decimal
from io import BytesIO
from itertools import batched
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_BATCH = 10_000
_MAX_NUMBER_DIGITS = 309
_SPARK_SCHEMA = (
    "path string, batch_date date, cells array<string>, numeric array<boolean>"
)
_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "batch_date": pa.date32(),
        "cells": pa.list_(pa.string()),
        "numeric": pa.list_(pa.bool_()),
    }
)
# Exceptions raised by zipfile, ElementTree and number parsing on a corrupt file.
_CORRUPT_WORKBOOK_ERRORS = (
    BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def parse_workbooks(workbooks: DataFrame, width: int) -> DataFrame:
    """Parse each workbook (`path`, `batch_date`, `content`) into the data rows of its first sheet.

    `cells` holds the first `width` columns as strings (null if empty), and `numeric` flags the
    numeric cells. Header and empty rows are skipped. An unreadable workbook produces a single
    row with null `cells`. XLSX limits a sheet to about a million rows.
    """

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(_decode_workbook_batches(batches, width), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(rows), _ARROW_SCHEMA)

    # Repartition because decoding costs far more per byte than Spark's partition sizing assumes.
    num_partitions = workbooks.sparkSession.sparkContext.defaultParallelism
    files_df = workbooks.select("path", "batch_date", "content").repartition(
        num_partitions, "path"
    )
    return files_df.mapInArrow(decode_partition, _SPARK_SCHEMA)


def _decode_workbook_batches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[dict]:
    for batch in batches:
        for path, batch_date, content in zip(*batch.columns, strict=True):
            file_metadata = {"path": path.as_py(), "batch_date": batch_date.as_py()}
            try:
                rows = list(_read_first_sheet(content.as_py(), width))
            except _CORRUPT_WORKBOOK_ERRORS:
                rows = [{}]
            yield from (file_metadata | row for row in rows)


def _read_first_sheet(content: bytes, width: int) -> Iterator[dict]:
    with ZipFile(BytesIO(content)) as archive:
        workbook_part = _read_relationships(archive, "")["officeDocument"]
        parts = _read_relationships(archive, workbook_part)
        shared_strings = []
        if "sharedStrings" in parts:
            shared_strings = [
                _extract_text(item)
                for item in _iter_elements(archive, parts["sharedStrings"], "si")
            ]
        first_sheet = ElementTree.fromstring(archive.read(workbook_part)).findall(
            "{*}sheets/{*}sheet"
        )[0]
        attributes = {_local_name(name): value for name, value in first_sheet.items()}
        for position, row in enumerate(
            _iter_elements(archive, parts[attributes["id"]], "row"), 1
        ):
            values = _parse_row_cells(row, shared_strings)
            if values and int(row.get("r", position)) > 1:
                cells, numeric = zip(
                    *[values.get(i, (None, False)) for i in range(width)]
                )
                yield {"cells": cells, "numeric": numeric}


def _read_relationships(archive: ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in _iter_elements(
        archive, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _iter_elements(
    archive: ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if _local_name(element.tag) == tag:
                yield element
                element.clear()


def _local_name(name: str) -> str:
    return name.rpartition("}")[2]


def _extract_text(element: ElementTree.Element) -> str:
    return "".join(
        run.text or "" for run in element.findall("{*}t") + element.findall("{*}r/{*}t")
    )


def _parse_row_cells(
    row: ElementTree.Element, shared_strings: list[str]
) -> dict[int, tuple[str, bool]]:
    """Return `(text, is_numeric)` for each non-empty cell in a row, keyed by column index."""
    values, col_index = {}, -1
    for cell in row.findall("{*}c"):
        col_index = (
            _column_number(cell.attrib["r"]) if "r" in cell.attrib else col_index + 1
        )
        cell_type = cell.get("t", "n")
        text = cell.findtext("{*}v")
        if cell_type == "inlineStr":
            text = "".join(_extract_text(item) for item in cell.findall("{*}is"))
        elif text and cell_type == "s":
            text = shared_strings[int(text)]
        elif text and cell_type == "d":
            text = text.replace("T", " ").removesuffix("Z")
        elif text and cell_type == "n":
            text = _normalize_number(text)
        if text:
            values[col_index] = (text, cell_type == "n")
    return values


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = 26 * number + ord(letter) - ord("A") + 1
    return number - 1


def _normalize_number(text: str) -> str:
    """Format integer values as plain digits, regardless of their notation in the sheet."""
    number = Decimal(text)
    is_in_range = number.is_finite() and number.adjusted() < _MAX_NUMBER_DIGITS
    return (
        str(int(number))
        if is_in_range and number == number.to_integral_value()
        else text
    )
