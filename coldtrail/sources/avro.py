"""Decode Avro values in the schema registry wire format, using the schema that each value's ID refers to.

``from_avro`` takes one schema per call and needs an extra Spark package, while a topic mixes schema versions.
Device readings are flat records of primitives, enums and nullable fields, so all values in a batch that share a
schema can be decoded field by field with vectorized operations.
"""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coldtrail.functions.records import schema_id
from coldtrail.functions.sql import named_columns
from coldtrail.functions.text import parse_strict_json
from coldtrail.sources.cursors import NULL_LENGTH, Cursors, get_binary_buffer
from coldtrail.workspace import broadcast_if_small

READING_FIELDS = """
    deviceId STRING, siteId STRING, eventTime BIGINT, seq BIGINT, activePowerW DOUBLE,
    reactivePowerVar DOUBLE, voltageV DOUBLE, frequencyHz DOUBLE, stateOfChargePct DOUBLE,
    exportLimitW DOUBLE, status STRING, firmwareVersion STRING, rawPayload BINARY, gridZone STRING"""

_FRAMING_BYTES = 5
_FLOAT_DTYPES = {"float": "<f4", "double": "<f8"}


class _UnsupportedTypeError(Exception):
    """The schema is not a flat record."""


def _scatter(values: pa.Array, selected: np.ndarray) -> pa.Array:
    """Place ``values`` at the positions where ``selected`` is true and fill the rest with nulls."""
    return values.take(pa.array(np.cumsum(selected) - 1, mask=~selected))


def _read_choice_index(
    cursors: Cursors, rows: np.ndarray, num_choices: int
) -> np.ndarray:
    index = cursors.varint(rows)
    cursors.require(rows, (index >= 0) & (index < num_choices))
    return index


def _read_bytes(cursors: Cursors, rows: np.ndarray, as_text: bool) -> pa.Array:
    lengths = cursors.varint(rows)
    cursors.require(rows, lengths >= 0)
    spans = cursors.spans(rows, lengths)
    if not as_text:
        return cursors.gather(spans)
    cursors.require_utf8(rows, spans)
    spans[~cursors.ok[rows], 1] = NULL_LENGTH
    return cursors.gather(spans).view(pa.string())


def _read(
    cursors: Cursors, rows: np.ndarray, kind: str | list | dict, enums: dict[str, list]
) -> pa.Array:
    """Read one field from the given records. ``enums`` collects enum definitions that later fields may reference."""
    if isinstance(kind, list):
        branch = _read_choice_index(cursors, rows, len(kind))
        non_null_branches = [
            index
            for index, item in enumerate(kind)
            if item not in ("null", {"type": "null"})
        ] or [0]
        if len(non_null_branches) > 1 or not kind:
            raise _UnsupportedTypeError
        selected = branch == non_null_branches[0]
        return _scatter(
            _read(cursors, rows[selected], kind[non_null_branches[0]], enums), selected
        )
    if isinstance(kind, dict):
        if kind.get("type") != "enum":
            return _read(cursors, rows, kind.get("type"), enums)
        name = str(kind.get("name")).rpartition(".")[2]
        enums[name] = kind.get("symbols", [])
        return _read(cursors, rows, name, enums)
    if kind == "null":
        return pa.nulls(len(rows))
    if kind == "boolean":
        byte = cursors.number(rows, "u1")
        cursors.require(rows, byte <= 1)
        return pa.array(byte == 1)
    if kind in ("int", "long"):
        return pa.array(cursors.varint(rows))
    if kind in _FLOAT_DTYPES:
        return pa.array(cursors.number(rows, _FLOAT_DTYPES[kind]))
    if kind in ("bytes", "string"):
        return _read_bytes(cursors, rows, kind == "string")
    symbols = enums.get(str(kind).rpartition(".")[2])
    if symbols is None:
        raise _UnsupportedTypeError
    index = _read_choice_index(cursors, rows, len(symbols))
    return pa.array(symbols, pa.string()).take(pa.array(index, mask=~cursors.ok[rows]))


def _cast_or_null(values: pa.Array, target_type: pa.DataType) -> pa.Array:
    """Cast to ``target_type``, or return all nulls so that a field with an incompatible type counts as missing."""
    try:
        return values.cast(target_type)
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
        return pa.nulls(len(values), target_type)


def _decode_with_layout(
    values: pa.Array, layout: str | None, target_schema: pa.Schema
) -> list[pa.Array]:
    """Decode values that share a schema. Return a success mask followed by one array per ``target_schema`` field."""
    data, offsets = get_binary_buffer(values.fill_null(b""))
    cursors = Cursors([data], offsets[:-1], offsets[1:])
    rows = np.arange(len(values))
    cursors.advance(rows, _FRAMING_BYTES)
    columns, enums = {}, {}
    try:
        for name, avro_type in json.loads(layout or "[]"):
            is_complex = avro_type is not None and avro_type.startswith(("[", "{"))
            columns[name] = _read(
                cursors, rows, json.loads(avro_type) if is_complex else avro_type, enums
            )
    except _UnsupportedTypeError:
        columns = {}
    is_valid = cursors.ok & bool(columns)
    indices = pa.array(rows, mask=~is_valid)
    nulls = pa.nulls(len(values))
    return [
        pa.array(is_valid),
        *(
            _cast_or_null(columns.get(f.name, nulls).take(indices), f.type)
            for f in target_schema
        ),
    ]


def _extract_field_layouts(schemas: DataFrame) -> DataFrame:
    """Return each schema's field names and types as compact JSON, or null unless it is an Avro device reading."""
    ddl = "STRUCT<fields: ARRAY<STRUCT<name: STRING, type: STRING>>>"
    parsed = schemas.select(
        "schema_id",
        "schema_type",
        *named_columns(avro=parse_strict_json("schema_text", ddl)),
    )
    is_reading = "coalesce(schema_type, 'AVRO') = 'AVRO' AND array_contains(avro.fields.name, 'eventTime')"
    layout = f"if({is_reading}, to_json(transform(avro.fields, f -> array(f.name, f.type))), NULL)"
    return parsed.select("schema_id", *named_columns(known_id="true", layout=layout))


def decode_values(
    records: DataFrame, schemas: DataFrame, fields: str = READING_FIELDS
) -> DataFrame:
    """Decode each ``record_value``, adding ``schema_id``, ``decode_error`` and the requested Avro ``fields``.

    ``schemas`` must come from a single registry. ``decode_error`` is null on success, otherwise ``no_schema_id``,
    ``unknown_id`` or ``decode_error``. ``record_value`` is retained only for values that fail to decode.
    """
    target_fields = StructType.fromDDL(fields)
    target_schema = to_arrow_schema(target_fields)
    layouts = broadcast_if_small(_extract_field_layouts(schemas))
    joined = records.select("*", *named_columns(schema_id=schema_id())).join(
        layouts, "schema_id", "left"
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded_layouts = batch["layout"].dictionary_encode(null_encoding="encode")
            for index, layout in enumerate(encoded_layouts.dictionary.to_pylist()):
                rows = batch.drop_columns("layout").filter(
                    encoded_layouts.indices.to_numpy() == index
                )
                is_valid, *field_arrays = _decode_with_layout(
                    rows["record_value"], layout, target_schema
                )
                failed_indices = pa.array(
                    np.arange(len(rows)), mask=is_valid.to_numpy(zero_copy_only=False)
                )
                columns = dict(zip(rows.column_names, rows.columns))
                columns |= {
                    "record_value": rows["record_value"].take(failed_indices),
                    "decodes": is_valid,
                }
                yield pa.record_batch(
                    columns | dict(zip(target_schema.names, field_arrays))
                )

    output_schema = StructType(
        [*joined.drop("layout").schema.add("decodes", "boolean"), *target_fields]
    )
    error = """CASE WHEN decodes THEN NULL WHEN schema_id IS NULL THEN 'no_schema_id'
                    WHEN known_id THEN 'decode_error' ELSE 'unknown_id' END"""
    decoded = joined.mapInArrow(decode_batches, output_schema).select(
        "*", *named_columns(decode_error=error)
    )
    return decoded.drop("known_id", "decodes")
