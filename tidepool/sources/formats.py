"""Avro and Protobuf payloads: export and decode jobs over whole tables.

Avro files are read and written by Spark's built-in Avro file format, with
an explicit reader or writer schema.  Protobuf messages are decoded with the
``google.protobuf`` runtime inside ``mapInArrow`` (Arrow batches per task),
since Spark's Protobuf functions are not on this classpath.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def avro_record(name: str, fields: Sequence[tuple[str, object, str | None]], namespace: str | None = None,
                doc: str | None = None, defaults: Mapping[str, object] | None = None) -> dict:
    """An Avro record schema with an optional namespace and docs for the record and each field."""
    rec: dict = {"type": "record", "name": name}
    if namespace:
        rec["namespace"] = namespace
    if doc:
        rec["doc"] = doc
    out = []
    for fname, ftype, fdoc in fields:
        f = {"name": fname, "type": ftype}
        if fdoc:
            f["doc"] = fdoc
        if defaults and fname in defaults:
            f["default"] = defaults[fname]
        out.append(f)
    rec["fields"] = out
    return rec


def encode_avro(df: DataFrame, path: str, key: Sequence[str], key_schema: dict, value_schema: dict,
                name: str = "Message", namespace: str | None = None) -> None:
    """Write rows as Avro messages: a record with a ``key`` record and a ``value`` record,
    each carrying its own full name and docs."""
    schema = {"type": "record", "name": name, "fields": [{"name": "key", "type": key_schema},
                                                         {"name": "value", "type": value_schema}]}
    if namespace:
        schema["namespace"] = namespace
    value_cols = [f["name"] for f in value_schema["fields"]]
    out = df.select(F.struct(*key).alias("key"), F.struct(*value_cols).alias("value"))
    out.write.format(AVRO_FORMAT).option("avroSchema", json.dumps(schema)).mode("errorifexists").save(path)


def reader_schema(versions: Mapping[int, dict], mode: str = "latest", inline: dict | None = None,
                  schema_id: int | None = None) -> dict:
    """Choose a reader schema: given inline, by id from ``versions``, or the latest version."""
    if mode == "inline":
        if inline is None:
            raise ValueError("inline mode needs a schema")
        return inline
    if mode == "id":
        return versions[schema_id]
    if mode == "latest":
        return versions[max(versions)]
    raise ValueError("mode must be inline, id or latest")


def decode_avro(spark: SparkSession, path: str, schema: dict) -> DataFrame:
    """Read Avro files under a reader schema; fields missing from the files take its defaults."""
    return spark.read.format(AVRO_FORMAT).option("avroSchema", json.dumps(schema)).load(path)


# --- Protobuf -----------------------------------------------------------------------------

_PROTO_TYPES = {"string": 9, "int64": 3, "int32": 5, "double": 1, "bool": 8, "bytes": 12}


def protobuf_descriptor(package: str, message: str, fields: Sequence[tuple[str, str]]) -> bytes:
    """A serialized ``FileDescriptorSet`` for one message of optional scalar fields (numbered in order).

    Fields are optional with presence, so a null survives a round trip.
    """
    from google.protobuf import descriptor_pb2

    fds = descriptor_pb2.FileDescriptorSet()
    fd = fds.file.add(name=f"{package}.{message}.proto", package=package, syntax="proto2")
    m = fd.message_type.add(name=message)
    for i, (fname, ftype) in enumerate(fields, start=1):
        m.field.add(name=fname, number=i, type=_PROTO_TYPES[ftype], label=1)
    return fds.SerializeToString()


def message_class_builder():
    """A function building the message class from a descriptor set.

    Defined inside a function so that tasks receive it by value and need no
    import of this package on the executors.
    """
    def build(descriptor_set: bytes, full_name: str):
        from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

        fds = descriptor_pb2.FileDescriptorSet.FromString(descriptor_set)
        pool = descriptor_pool.DescriptorPool()
        for f in fds.file:
            pool.Add(f)
        return message_factory.GetMessageClass(pool.FindMessageTypeByName(full_name))

    return build


def decode_protobuf(df: DataFrame, descriptor_set: bytes, full_name: str, fields: Sequence[tuple[str, str]],
                    value: str = "value", passthrough: Sequence[str] = ()) -> DataFrame:
    """Decode a Protobuf message from the ``value`` bytes of each row, with an ``error`` column.

    Undecodable payloads give null fields and a non-null error instead of
    failing the task.
    """
    spark_types = {"string": "string", "int64": "bigint", "int32": "int", "double": "double", "bool": "boolean",
                   "bytes": "binary"}
    keep = list(passthrough)
    schema = ", ".join([*(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in keep),
                        *(f"`{n}` {spark_types[t]}" for n, t in fields), "error string"])
    names = [n for n, _ in fields]

    build = message_class_builder()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow as pa
        from google.protobuf.message import DecodeError

        cls = build(descriptor_set, full_name)
        for b in batches:
            data = b.to_pydict()
            cols = {n: [] for n in names}
            errors = []
            for raw in data[value]:
                try:
                    if raw is None:
                        raise DecodeError("null payload")
                    m = cls.FromString(raw)
                    for n in names:
                        cols[n].append(getattr(m, n) if m.HasField(n) else None)
                    errors.append(None)
                except DecodeError as e:
                    for n in names:
                        cols[n].append(None)
                    errors.append(str(e) or "undecodable payload")
            yield pa.RecordBatch.from_pydict({**{c: data[c] for c in keep}, **cols, "error": errors})

    return df.select(*keep, value).mapInArrow(run, schema)
