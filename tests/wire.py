"""A minimal protobuf encoder and decoder, independent of the package's own decoder."""

import struct

# GTFS-Realtime field numbers and types. A list marks a repeated field and a set marks an enum.
_TRIP_FIELDS = {
    1: ("trip_id", "text"),
    2: ("start_time", "text"),
    3: ("start_date", "text"),
    4: ("schedule_relationship", {0, 1, 2, 3, 5, 6, 7}),
    5: ("route_id", "text"),
}
_VEHICLE_FIELDS = {
    1: ("id", "text"),
    2: ("label", "text"),
    3: ("license_plate", "text"),
}
_EVENT_FIELDS = {1: ("delay", "i32"), 2: ("time", "i64"), 3: ("uncertainty", "i32")}
_STOP_FIELDS = {
    1: ("stop_sequence", "u32"),
    2: ("arrival", _EVENT_FIELDS),
    3: ("departure", _EVENT_FIELDS),
    4: ("stop_id", "text"),
    5: ("schedule_relationship", {0, 1, 2, 3}),
}
_POSITION = {
    1: ("latitude", "float"),
    2: ("longitude", "float"),
    3: ("bearing", "float"),
    5: ("speed", "float"),
}
_SELECTOR_FIELDS = {
    1: ("agency_id", "text"),
    2: ("route_id", "text"),
    3: ("route_type", "i32"),
    4: ("trip", _TRIP_FIELDS),
    5: ("stop_id", "text"),
}
_TRANSLATED_STRING_FIELDS = {
    1: ("translation", [{1: ("text", "text"), 2: ("language", "text")}])
}
_ALERT_FIELDS = {
    1: ("active_period", [{1: ("start", "u64"), 2: ("end", "u64")}]),
    5: ("informed_entity", [_SELECTOR_FIELDS]),
    6: ("cause", set(range(1, 13))),
    7: ("effect", set(range(1, 12))),
    8: ("url", _TRANSLATED_STRING_FIELDS),
    10: ("header_text", _TRANSLATED_STRING_FIELDS),
    11: ("description_text", _TRANSLATED_STRING_FIELDS),
}
_TRIP_UPDATE_FIELDS = {
    1: ("trip", _TRIP_FIELDS),
    2: ("stop_time_update", [_STOP_FIELDS]),
    3: ("vehicle", _VEHICLE_FIELDS),
}
_ENTITY_FIELDS = {
    1: ("id", "text"),
    3: ("trip_update", _TRIP_UPDATE_FIELDS),
    4: (
        "vehicle",
        {
            1: ("trip", _TRIP_FIELDS),
            2: ("position", _POSITION),
            8: ("vehicle", _VEHICLE_FIELDS),
        },
    ),
    5: ("alert", _ALERT_FIELDS),
}
_MESSAGE_FIELDS = {
    1: ("header", {1: ("version", "text"), 3: ("time", "u64")}),
    2: ("entity", [_ENTITY_FIELDS]),
}


def _wire_type(field_type) -> int:
    return (
        2
        if isinstance(field_type, dict) or field_type == "text"
        else 5 if field_type == "float" else 0
    )


def _encode_varint(value: int) -> bytes:
    value %= 2**64
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def encode(message: dict, fields: dict = _MESSAGE_FIELDS) -> bytes:
    """Serialize a message given as nested dicts, omitting fields set to None."""
    encoded = b""
    for field_number, (name, field_type) in fields.items():
        if message.get(name) is None:
            continue
        values = message[name] if isinstance(field_type, list) else [message[name]]
        field_type = field_type[0] if isinstance(field_type, list) else field_type
        for value in values:
            encoded += _encode_varint(field_number << 3 | _wire_type(field_type))
            if field_type == "float":
                encoded += struct.pack("<f", value)
            elif _wire_type(field_type) == 0:
                encoded += _encode_varint(value)
            else:
                payload = (
                    value.encode()
                    if field_type == "text"
                    else encode(value, field_type)
                )
                encoded += _encode_varint(len(payload)) + payload
    return encoded


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(data[offset : offset + 10]):
        value |= (byte & 127) << 7 * i
        if byte < 128:
            return value, offset + i + 1
    raise ValueError("unfinished number")


def decode(data: bytes, fields: dict = _MESSAGE_FIELDS) -> dict:
    """Parse a message's present fields into nested dicts. Raise ValueError on malformed input."""
    message, offset = {}, 0
    while offset < len(data):
        tag, offset = _read_varint(data, offset)
        field_number, wire_type = tag >> 3, tag & 7
        if field_number == 0 or wire_type not in (0, 1, 2, 5):
            raise ValueError("bad tag")
        if wire_type == 0:
            raw, offset = _read_varint(data, offset)
        else:
            size, offset = (
                _read_varint(data, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            raw = data[offset : offset + size]
            offset = offset + size
            if offset > len(data):
                raise ValueError("cut off")

        name, field_type = fields.get(field_number, (None, None))
        is_repeated = isinstance(field_type, list)
        field_type = field_type[0] if is_repeated else field_type
        if name is None or wire_type != _wire_type(field_type):
            continue
        if is_repeated:
            message.setdefault(name, []).append(decode(raw, field_type))
        elif not isinstance(field_type, set) or raw in field_type:
            message[name] = _decode_value(raw, field_type)
    return message


def _decode_value(raw, field_type):
    if isinstance(field_type, dict):
        return decode(raw, field_type)
    if isinstance(field_type, set):
        return raw
    if field_type == "text":
        return raw.decode()
    if field_type == "float":
        return struct.unpack("<f", raw)[0]
    modulus = 2 ** int(field_type[1:])
    return (
        (raw + modulus // 2) % modulus - modulus // 2
        if field_type[0] == "i"
        else raw % modulus
    )
