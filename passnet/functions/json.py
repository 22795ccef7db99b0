"""Strict JSON parsing for documents of any size, and helpers for inspecting Spark variant values."""

import uuid
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType, VariantType

from passnet.workers import release_memory

# Spark's parsers ignore trailing content after the first value. To detect it, the input is parsed as the first element
# of an array and accepted only if this sentinel appears in the second. The name is random so no input can forge it.
_CORRUPT_RECORD_COLUMN = f"mark_{uuid.uuid4().hex}"

# A type mismatch populates the corrupt record column instead of silently becoming null.
_CORRUPT_RECORD_OPTIONS = {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}

# Accept all standard JSON and no extensions. By default, the parser rejects long numbers and deep nesting.
_STRICT_JSON_OPTIONS = {
    **dict.fromkeys(("allowSingleQuotes", "allowNonNumericNumbers"), "false"),
    **dict.fromkeys(("maxNumLen", "maxStringLen", "maxNestingDepth"), str(2**31 - 1)),
}

_IS_STRUCTURAL_BYTE = bytes(byte in b'"[]{},' for byte in range(256))
_DEPTH_CHANGE = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate object keys in variants, keeping the last value. Spark rejects this valid JSON by default.

    Spark reads the setting at execution time, so it has to remain set. An existing session value is not overridden.
    """
    if spark.conf.get("spark.sql.variant.allowDuplicateKeys", None) is None:
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating the expensive ``value`` once even if ``func`` references it repeatedly."""
    return F.get(F.transform(F.array(value), func), 0)


def is_utf8(payload: Column) -> Column:
    return F.is_valid_utf8(payload.cast("string"))


def parse_json_array(payload: Column, schema: StructType) -> Column:
    """Parse bytes as an array of ``schema``; null unless they are a single UTF-8 JSON array of conforming objects."""
    values_field = f"values_{_CORRUPT_RECORD_COLUMN}"
    wrapper_schema = StructType().add(
        values_field, ArrayType(ArrayType(_with_corrupt_record_column(schema)))
    )
    wrapped = F.concat(
        F.lit(f'{{"{values_field}":['),
        _decode_utf8(payload),
        F.lit(f',[{{"{_CORRUPT_RECORD_COLUMN}":""}}]]}}'),
    )

    def extract_if_valid(parsed: Column) -> Column:
        records = F.get(parsed[values_field], 0)
        sentinel = F.get(parsed[values_field], 1)
        is_valid = (
            parsed[_CORRUPT_RECORD_COLUMN].isNull()
            & F.get(sentinel, 0)[_CORRUPT_RECORD_COLUMN].isNotNull()
            & F.forall(records, F.isnotnull)
        )
        return F.when(
            is_valid,
            F.transform(
                records, lambda record: record.dropFields(_CORRUPT_RECORD_COLUMN)
            ),
        )

    return evaluate_once(
        F.from_json(
            wrapped,
            _with_corrupt_record_column(wrapper_schema),
            _CORRUPT_RECORD_OPTIONS | _STRICT_JSON_OPTIONS,
        ),
        extract_if_valid,
    )


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse valid JSON text as a struct; null unless it is an object whose declared fields all conform to ``schema``.

    A later duplicate key may override a mistyped value, so a failed parse is retried with keys deduplicated.
    """

    def try_parse(candidate: Column) -> Column:
        parsed = F.from_json(
            candidate,
            _with_corrupt_record_column(schema),
            _CORRUPT_RECORD_OPTIONS | _STRICT_JSON_OPTIONS,
        )
        return evaluate_once(
            parsed,
            lambda record: F.when(
                record[_CORRUPT_RECORD_COLUMN].isNull(),
                record.dropFields(_CORRUPT_RECORD_COLUMN),
            ),
        )

    return F.coalesce(try_parse(text), try_parse(F.to_json(F.try_parse_json(text))))


def is_json(payload: Column) -> Column:
    """Check whether the bytes are exactly one UTF-8 JSON value, without materializing it.

    Input with extra values could parse inside an array, and input with extra members inside an object, but never both.
    """

    def parses_to_sentinel(prefix: str, suffix: str) -> Column:
        wrapped = F.concat(
            F.lit(f'{{"":{prefix}'),
            _decode_utf8(payload),
            F.lit(f'{suffix},"{_CORRUPT_RECORD_COLUMN}":""}}'),
        )
        return F.from_json(
            wrapped, _with_corrupt_record_column(StructType()), _STRICT_JSON_OPTIONS
        )[_CORRUPT_RECORD_COLUMN].isNotNull()

    return parses_to_sentinel("", "") & parses_to_sentinel("[", "]")


def is_document(payload: Column, openers: str = "[{") -> Column:
    """Check whether the bytes are exactly one JSON array or object whose opening bracket is in ``openers``."""
    return payload.cast("string").rlike(rf"\A\s*[\Q{openers}\E]") & is_json(payload)


def document_elements(payload: Column, openers: str = "[{") -> Column:
    """Return the raw text of each element, or null for an invalid document. A top-level object is a single element.

    Spark's parsers don't expose element offsets, so documents are validated in Spark and then split in Python.
    Splitting needs several times the batch size in memory, so callers use ``limit_arrow_batch_size``.
    """

    @F.arrow_udf(ArrayType(StringType()))
    def split_elements(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_cut_all, batches)
        release_memory()

    return split_elements(F.when(is_document(payload, openers), payload))


def parse_variant(text: Column) -> Column:
    """Parse valid JSON text as a variant, preserving value types. Overlong digit sequences are truncated."""
    return F.coalesce(
        F.try_parse_json(text),
        F.parse_json(F.regexp_replace(text, r"([0-9]{300})[0-9]+", "$1")),
    )


def is_object(value: Column) -> Column:
    return F.try_variant_get(value, "$", "struct<>").isNotNull()


def array_elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other value."""
    return value.try_cast("array<variant>")


def object_fields(value: Column) -> Column:
    """Return the fields of a JSON object as a map, or null for any other value."""
    return value.try_cast("map<string, variant>")


def integer_value(value: Column) -> Column:
    """Return a JSON integer as a long. Numeric strings, decimals and booleans return null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def integer_field(value: Column, name: str) -> Column:
    """Extract the field ``name`` from a JSON object, or null if it is not an integer."""
    return integer_value(F.try_variant_get(value, f"$.{name}", "variant"))


def integer_member(text: Column, name: str) -> Column:
    """Like ``integer_field``, but takes valid JSON text and parses only the requested field."""
    member = parse_json_object(text, StructType().add(name, VariantType()))[name]
    return F.when(text.startswith("{"), evaluate_once(member, integer_value))


def string_value(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def value_kind(value: Column) -> Column:
    """Return the JSON type name: 'object', 'array', 'string', 'number', 'boolean' or 'null'."""
    scalar_types = F.create_map(
        *map(F.lit, ("STRING", "string", "BOOLEAN", "boolean", "VOID", "null"))
    )
    return (
        F.when(is_object(value), "object")
        .when(array_elements(value).isNotNull(), "array")
        .otherwise(
            F.coalesce(
                F.try_element_at(scalar_types, F.schema_of_variant(value)),
                F.lit("number"),
            )
        )
    )


def _cut_all(documents: pa.Array) -> pa.Array:
    return pa.array(
        (
            document and _split_json_array(document)
            for document in documents.to_pylist()
        ),
        pa.list_(pa.string()),
    )


def _split_json_array(document: bytes) -> list[bytes]:
    """Split a valid JSON array on its top-level commas, ignoring those inside strings and nested values."""
    text = document.strip()
    if text.startswith(b"{"):
        return [text]
    masked_text = text.replace(b"\\\\", b"__").replace(b'\\"', b"__")
    offsets = np.flatnonzero(
        np.frombuffer(masked_text.translate(_IS_STRUCTURAL_BYTE), bool)
    )
    tokens = np.frombuffer(text, np.uint8)[offsets]
    is_unquoted = ~np.logical_xor.accumulate(tokens == ord('"'))
    depths = np.cumsum(_DEPTH_CHANGE[tokens] * is_unquoted, dtype=np.int32)
    boundaries = [
        0,
        *offsets[is_unquoted & (depths == 1) & (tokens == ord(","))].tolist(),
        len(text) - 1,
    ]
    return [
        element
        for start, end in pairwise(boundaries)
        if (element := text[start + 1 : end].strip())
    ]


def _decode_utf8(payload: Column) -> Column:
    return F.try_validate_utf8(payload.cast("string"))


def _with_corrupt_record_column(schema: StructType) -> StructType:
    return StructType(list(schema)).add(_CORRUPT_RECORD_COLUMN, StringType())
