"""Reference encoders and decoders that process the binary formats one field at a time."""

import hashlib
import io
import json
import struct
import zlib
from collections import namedtuple

import zstandard

Record = namedtuple(
    "Record", "partition offset ts key value headers ts_type", defaults=[0]
)

BACKUP_METADATA_HEADERS = {
    "x-original-offset",
    "x-original-timestamp",
    "x-source-partition",
    "x-source-cluster",
}


def sha256_hex(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def encode_length_prefixed(data, byte_order):
    return (
        struct.pack(byte_order + "i", -1)
        if data is None
        else struct.pack(byte_order + "i", len(data)) + data
    )


def user_headers(record):
    return [
        (key, value)
        for key, value in record.headers
        if key not in BACKUP_METADATA_HEADERS
    ]


def decode_int_header(record, key, size=8):
    value = dict(record.headers).get(key)
    return (
        int.from_bytes(value, "little", signed=True)
        if value is not None and len(value) == size
        else None
    )


def with_bookkeeping(record):
    metadata_headers = [
        ("x-original-offset", record.offset),
        ("x-original-timestamp", record.ts),
    ]
    return record._replace(
        headers=(
            *record.headers,
            *((key, struct.pack("<q", value)) for key, value in metadata_headers),
        )
    )


def canonical(record):
    headers = user_headers(record)
    parts = [struct.pack(">iqq", record.partition, record.offset, record.ts)]
    parts += [
        encode_length_prefixed(record.key, ">"),
        encode_length_prefixed(record.value, ">"),
        struct.pack(">i", len(headers)),
    ]
    return b"".join(
        parts
        + [
            encode_length_prefixed(key.encode(), ">")
            + encode_length_prefixed(value, ">")
            for key, value in headers
        ]
    )


def digest(records):
    return sha256_hex(b"".join(map(canonical, records))) if records else None


def schema_id(record):
    value = record.value
    return (
        int.from_bytes(value[1:5])
        if value and len(value) >= 5 and value[0] == 0
        else None
    )


def frame(record):
    body = (
        struct.pack("<qq", record.ts, record.offset)
        + encode_length_prefixed(record.key, "<")
        + encode_length_prefixed(record.value, "<")
    )
    body += struct.pack("<H", len(record.headers))
    for key, value in record.headers:
        body += (
            struct.pack("<H", len(key.encode()))
            + key.encode()
            + encode_length_prefixed(value, "<")
        )
    return struct.pack("<I", len(body)) + body


def build_archive_object(body, count=0, first=0, last=0, codec=1, version=1):
    """Wrap an already compressed body in the archive header and CRC footer."""
    content = (
        b"KBAK" + struct.pack("<BBHQqq", version, codec, 0, count, first, last) + body
    )
    return content + struct.pack("<I", zlib.crc32(content)) + b"BKAE"


def encode_archive_object(records, codec=1, **header_overrides):
    payload = b"".join(map(frame, records))
    offset_bounds = (
        {"first": records[0].offset, "last": records[-1].offset} if records else {}
    )
    body = zstandard.compress(payload, 3) if codec == 1 else payload
    return build_archive_object(
        body,
        **({"count": len(records), "codec": codec} | offset_bounds | header_overrides)
    )


class BinaryReader(io.BytesIO):
    def take(self, size):
        if not 0 <= size <= len(self.getbuffer()) - self.tell():
            raise ValueError("out of bytes")
        return self.read(size)

    def number(self, fmt):
        return struct.unpack(fmt, self.take(struct.calcsize(fmt)))[0]

    def nullable(self):
        size = self.number("<i")
        return None if size < 0 else self.take(size)

    def varint(self):
        zigzag = 0
        for shift in range(0, 70, 7):
            byte = self.number("B")
            zigzag |= (byte & 127) << shift
            if byte < 128:
                zigzag %= 2**64
                return (zigzag >> 1) ^ -(zigzag & 1)
        raise ValueError("endless number")

    def choice(self, options):
        index = self.varint()
        if not 0 <= index < len(options):
            raise ValueError("no such option")
        return options[index]

    @property
    def done(self):
        return self.tell() == len(self.getbuffer())


def _decode_frames(payload, partition):
    payload_reader = BinaryReader(payload)
    records = []
    while not payload_reader.done:
        frame_reader = BinaryReader(payload_reader.take(payload_reader.number("<I")))
        ts = frame_reader.number("<q")
        offset = frame_reader.number("<q")
        key = frame_reader.nullable()
        value = frame_reader.nullable()
        header_count = frame_reader.number("<H")
        headers = tuple(
            (
                frame_reader.take(frame_reader.number("<H")).decode(),
                frame_reader.nullable(),
            )
            for _ in range(header_count)
        )
        if not frame_reader.done:
            raise ValueError("bytes left in a frame")
        records.append(Record(partition, offset, ts, key, value, headers))
    return records


def _decompress(body):
    decompressor = zstandard.ZstdDecompressor().decompressobj()
    payload = decompressor.decompress(body)
    if not decompressor.eof:
        raise ValueError("cut off")
    return payload + (
        _decompress(decompressor.unused_data) if decompressor.unused_data else b""
    )


def decode_archive_object(content, partition=0):
    """Decode an archive object and return its status, header (count, first, last) and records."""
    if content is None:
        return "missing", None, []
    if len(content) < 40:
        return "too_short", None, []
    error_checks = {
        "bad_magic": content[:4] != b"KBAK" or content[-4:] != b"BKAE",
        "bad_version": content[4] != 1,
        "bad_crc": zlib.crc32(content[:-8]) != int.from_bytes(content[-8:-4], "little"),
        "bad_codec": content[5] > 1,
    }
    for status, failed in error_checks.items():
        if failed:
            return status, None, []
    try:
        payload = _decompress(content[32:-8]) if content[5] else content[32:-8]
        return (
            "readable",
            struct.unpack("<Qqq", content[8:32]),
            _decode_frames(payload, partition),
        )
    except (ValueError, zstandard.ZstdError):
        return "bad_payload", None, []


def varint(value):
    zigzag = (value << 1) ^ (value >> 63)
    encoded = b""
    while zigzag > 127:
        zigzag, encoded = zigzag >> 7, encoded + bytes([zigzag & 127 | 128])
    return encoded + bytes([zigzag])


def encode_avro_field(avro_type, value):
    if isinstance(avro_type, list):
        index = (
            avro_type.index("null") if value is None else 1 - avro_type.index("null")
        )
        return varint(index) + encode_avro_field(avro_type[index], value)
    if isinstance(avro_type, dict):
        return (
            varint(avro_type["symbols"].index(value))
            if avro_type["type"] == "enum"
            else encode_avro_field(avro_type["type"], value)
        )
    if avro_type in ("string", "bytes"):
        data = value.encode() if avro_type == "string" else value
        return varint(len(data)) + data
    if avro_type in ("int", "long"):
        return varint(value)
    return (
        b""
        if avro_type == "null"
        else struct.pack(
            {"boolean": "?", "float": "<f", "double": "<d"}[avro_type], value
        )
    )


def encode_avro_value(registry_id, schema, **fields):
    body = b"".join(
        encode_avro_field(field["type"], fields.get(field["name"]))
        for field in schema["fields"]
    )
    return b"\0" + registry_id.to_bytes(4) + body


def _decode_avro_field(reader, avro_type):
    if isinstance(avro_type, list):
        return _decode_avro_field(reader, reader.choice(avro_type))
    if isinstance(avro_type, dict):
        return (
            reader.choice(avro_type["symbols"])
            if avro_type["type"] == "enum"
            else _decode_avro_field(reader, avro_type["type"])
        )
    return {
        "null": lambda: None,
        "boolean": lambda: [False, True][reader.number("B")],
        "int": reader.varint,
        "long": reader.varint,
        "float": lambda: reader.number("<f"),
        "double": lambda: reader.number("<d"),
        "bytes": lambda: reader.take(reader.varint()),
        "string": lambda: reader.take(reader.varint()).decode(),
    }[avro_type]()


def decode_avro_value(record, registry):
    """Return the fields of a record's Avro value, or ``None`` if decoding fails or ``eventTime`` is absent."""
    schema_row = registry.get(schema_id(record))
    if schema_row is None or schema_row["schema_type"] not in (None, "AVRO"):
        return None
    try:
        reader = BinaryReader(record.value[5:])
        fields = {
            field["name"]: _decode_avro_field(reader, field["type"])
            for field in json.loads(schema_row["schema_text"])["fields"]
        }
    except (ValueError, LookupError):
        return None
    return fields if "eventTime" in fields else None


def murmur2(data):
    def multiply(value):
        return value * 0x5BD1E995 % 2**32

    aligned_length = len(data) // 4 * 4
    state = 0x9747B28C ^ len(data)
    for (word,) in struct.iter_unpack("<I", data[:aligned_length]):
        state = multiply(state) ^ multiply(multiply(word) ^ multiply(word) >> 24)
    if data[aligned_length:]:
        state = multiply(state ^ int.from_bytes(data[aligned_length:], "little"))
    state = multiply(state ^ state >> 13)
    return state ^ state >> 15
