"""Decode protobuf snapshots into nested columns.

This is the only step of a load that runs outside the JVM. The protobuf runtime parses and validates
each payload, and the parsed messages are then converted field by field into Arrow columns.
"""

import sys
from collections.abc import Callable, Collection, Iterator, Mapping
from itertools import chain, compress, repeat
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tramyard.feeds import ENUMERATIONS, MESSAGES, to_spark_type

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Parsed messages and their columns use many times the memory of the raw payloads. To bound memory
# regardless of Spark's batch size, each batch is decoded and yielded in slices of about this size.
_SLICE_BYTES = 1 << 20

_MAX_BIGINT = 2**63 - 1

_SNAPSHOT_METADATA_SCHEMA = "n_bytes bigint, status string, feed_version string, header_time bigint, n_entities bigint"


def build_decoder(
    excluded_fields: Mapping[str, Collection[str]], with_entities: bool = True
) -> Callable[[Column], Column]:
    """Build a UDF that decodes a struct of payloads into a struct of snapshots.

    `excluded_fields` maps each payload's name in the struct to the fields, given as
    'Message.field', that are validated but not converted.

    Each snapshot has `n_bytes` and a `status`: 'missing' for null or empty content, 'undecodable'
    for a malformed wire format or invalid UTF-8, and 'decoded' otherwise. Only decoded snapshots
    have `feed_version`, `header_time`, `n_entities` and the `entity` array, which dominates the
    cost. Absent fields are null, and unsigned values are clamped to the maximum bigint.
    """
    result_schema = StructType()
    descriptor = _build_descriptor()
    for name, excluded in excluded_fields.items():
        entity_ddl = (
            f", entity {to_spark_type('Entity', True, excluded)}"
            if with_entities
            else ""
        )
        result_schema.add(
            name, StructType.fromDDL(_SNAPSHOT_METADATA_SCHEMA + entity_ddl)
        )
    fields = list(to_arrow_type(result_schema))

    @arrow_udf(result_schema)
    def decode_snapshots(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parse = _build_parser(descriptor)
        for chunk in chain.from_iterable(map(_slice_batch, batches)):
            columns = [
                _decode_snapshots(chunk.field(f.name).to_pylist(), parse, f.type)
                for f in fields
            ]
            yield pa.StructArray.from_arrays(columns, fields=fields)

    # The UDF is deterministic, but marking it otherwise stops Spark re-evaluating it in filters.
    return decode_snapshots.asNondeterministic()


def decode(files_df: DataFrame, with_entities: bool = True) -> DataFrame:
    """Replace the `content` column with the decoded fields described in `build_decoder`."""
    snapshots = build_decoder({"content": ()}, with_entities)(struct("content"))
    decoded_df = files_df.withColumn("content", snapshots["content"])
    return decoded_df.selectExpr("* EXCEPT (content)", "content.*")


def _build_descriptor() -> bytes:
    """Build the serialized file descriptor, using proto2 semantics plus UTF-8 validation."""
    from google.protobuf import descriptor_pb2 as proto

    file_proto = proto.FileDescriptorProto(
        name="feed.proto", syntax="editions", edition="EDITION_2023"
    )
    file_proto.options.features.enum_type = proto.FeatureSet.CLOSED
    for name, enumeration in ENUMERATIONS.items():
        values = file_proto.enum_type.add(name=name).value
        for number, label in enumeration.names.items():
            values.add(name=f"{name}_{label}", number=number)
    for name, fields in MESSAGES.items():
        message = file_proto.message_type.add(name=name)
        for field in fields:
            label = "LABEL_REPEATED" if field.repeated else "LABEL_OPTIONAL"
            if field.type in MESSAGES:
                type_kwargs = {"type": "TYPE_MESSAGE", "type_name": f".{field.type}"}
            elif field.type in ENUMERATIONS:
                type_kwargs = {"type": "TYPE_ENUM", "type_name": f".{field.type}"}
            else:
                type_kwargs = {"type": f"TYPE_{field.type.upper()}"}
            message.field.add(
                name=field.name, number=field.number, label=label, **type_kwargs
            )
    return file_proto.SerializeToString()


def _build_parser(descriptor: bytes) -> Callable:
    """Build a parser that returns a payload's message, or None if it is empty or malformed."""
    from google.protobuf import descriptor_pool, message, message_factory

    file_descriptor = descriptor_pool.DescriptorPool().AddSerializedFile(descriptor)
    message_class = message_factory.GetMessageClass(
        file_descriptor.message_types_by_name["Message"]
    )

    def parse(payload: bytes | None):
        try:
            return message_class.FromString(payload) if payload else None
        except message.DecodeError:
            return None

    return parse


def _slice_batch(batch: pa.StructArray) -> Iterator[pa.StructArray]:
    sizes = sum(
        pc.binary_length(payloads).fill_null(0).to_numpy()
        for payloads in batch.flatten()
    )
    start, buffered_bytes = 0, 0
    for end, size in enumerate(sizes.tolist(), 1):
        buffered_bytes += size
        if buffered_bytes >= _SLICE_BYTES or end == len(batch):
            yield batch[start:end]
            start, buffered_bytes = end, 0


def _decode_snapshots(
    payloads: list[bytes | None], parse: Callable, struct_type: pa.StructType
) -> pa.Array:
    parse_results = [parse(payload) for payload in payloads]
    is_decoded = np.array([message is not None for message in parse_results], bool)
    messages = list(compress(parse_results, is_decoded))

    header_type = pa.struct(
        {"version": struct_type.field("feed_version").type, "time": pa.int64()}
    )
    version, time = _field_to_array(messages, "header", header_type).flatten()
    decoded_columns = [
        version,
        time,
        pa.array([len(message.entity) for message in messages], pa.int64()),
    ]
    if struct_type.get_field_index("entity") >= 0:
        decoded_columns.append(
            _field_to_array(messages, "entity", struct_type.field("entity").type)
        )

    sizes = [len(payload or b"") for payload in payloads]
    statuses = [
        "decoded" if decoded else "undecodable" if size else "missing"
        for decoded, size in zip(is_decoded, sizes)
    ]
    columns = [pa.array(sizes, pa.int64()), pa.array(statuses, version.type)]
    columns += [_expand_with_nulls(values, is_decoded) for values in decoded_columns]
    return pa.StructArray.from_arrays(columns, fields=list(struct_type))


def _field_to_array(messages: list, name: str, dtype: pa.DataType) -> pa.Array:
    """Extract field `name` from messages of one type as an Arrow array, with nulls where absent."""
    if not messages:
        return pa.array([], dtype)
    get_value = attrgetter(name)
    has_field = type(messages[0]).HasField
    if pa.types.is_list(dtype):
        lists = [get_value(message)[:] for message in messages]
        elements = _messages_to_struct_array(
            list(chain.from_iterable(lists)), dtype.value_type
        )
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, lists)]), elements, type=dtype
        )

    is_present = bytes(map(has_field, messages, repeat(name)))
    values = list(map(get_value, compress(messages, is_present)))
    field = messages[0].DESCRIPTOR.fields_by_name[name]
    if field.type == field.TYPE_UINT64:
        values = [min(value, _MAX_BIGINT) for value in values]
    present = (
        _messages_to_struct_array(values, dtype)
        if pa.types.is_struct(dtype)
        else pa.array(values, dtype)
    )
    return _expand_with_nulls(present, np.frombuffer(is_present, bool))


def _messages_to_struct_array(messages: list, struct_type: pa.StructType) -> pa.Array:
    columns = [
        _field_to_array(messages, field.name, field.type) for field in struct_type
    ]
    return pa.StructArray.from_arrays(columns, fields=list(struct_type))


def _expand_with_nulls(values: pa.Array, is_present: np.ndarray) -> pa.Array:
    """Scatter `values` in order to the positions where `is_present`, with nulls elsewhere."""
    if len(values) == len(is_present):
        return values
    return values.take(pa.array(np.cumsum(is_present) - 1, mask=~is_present))
