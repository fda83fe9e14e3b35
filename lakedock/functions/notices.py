"""Reading bucket notifications: envelope attributes and the object metadata payload."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakedock.functions.common import col, iso_timestamp, whole_number

FINALIZE = "OBJECT_FINALIZE"
METADATA_UPDATE = "OBJECT_METADATA_UPDATE"
ARCHIVE = "OBJECT_ARCHIVE"
DELETE = "OBJECT_DELETE"

EVENT_ORDER = (FINALIZE, METADATA_UPDATE, ARCHIVE, DELETE)
"""Order of event types that share a generation and a time: a write comes before its removal."""

PAYLOAD_FIELDS = (
    "kind",
    "id",
    "selfLink",
    "name",
    "bucket",
    "generation",
    "metageneration",
    "contentType",
    "timeCreated",
    "updated",
    "storageClass",
    "timeStorageClassUpdated",
    "size",
    "md5Hash",
    "mediaLink",
    "crc32c",
    "etag",
)
"""The 17 fields of an object metadata payload; all arrive as JSON strings."""

PAYLOAD_SCHEMA = "struct<" + ", ".join(f"`{f}`: string" for f in PAYLOAD_FIELDS) + ">"


def attr(name: str) -> Column:
    return F.col("attributes").getField(name)


def bucket_id() -> Column:
    return attr("bucketId")


def object_id() -> Column:
    return attr("objectId")


def event_type() -> Column:
    return attr("eventType")


def generation() -> Column:
    """``attributes.objectGeneration`` as a number; null if it is not a whole number."""
    return whole_number(attr("objectGeneration"))


def version_uri() -> Column:
    """Address of the object version a notification is about, generation as sent."""
    return F.concat(F.lit("gs://"), attr("bucketId"), F.lit("/"), attr("objectId"), F.lit("#"), attr("objectGeneration"))


def event_time() -> Column:
    """``attributes.eventTime`` as a timestamp; null if unparsable."""
    return iso_timestamp(attr("eventTime"))


def event_rank(kind: str | Column) -> Column:
    """Position of an event type in :data:`EVENT_ORDER`; unknown types sort last."""
    k = col(kind)
    expr = F.lit(len(EVENT_ORDER))
    for i, name in reversed(list(enumerate(EVENT_ORDER))):
        expr = F.when(k == F.lit(name), F.lit(i)).otherwise(expr)
    return expr


def payload_json(data: str | Column) -> Column:
    """The payload text: base64 decoded, read as UTF-8; null if it is not valid base64 or not valid UTF-8."""
    text = F.try_to_binary(col(data), F.lit("base64")).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def payload_is_object(json_text: str | Column) -> Column:
    """True when the text is a JSON object."""
    return F.json_object_keys(col(json_text)).isNotNull()


def parse_payload(data: str | Column) -> Column:
    """Struct of the payload fields as strings; null unless the data decodes to a JSON object."""
    j = payload_json(data)
    return F.when(payload_is_object(j), F.from_json(j, PAYLOAD_SCHEMA))


def typed_payload(p: str | Column) -> dict[str, Column]:
    """Typed columns from a parsed payload struct (see :func:`parse_payload`)."""
    s = col(p)
    md5 = s.getField("md5Hash")
    return {
        "name": s.getField("name"),
        "bucket": s.getField("bucket"),
        "generation": whole_number(s.getField("generation")),
        "metageneration": whole_number(s.getField("metageneration")),
        "size": whole_number(s.getField("size")),
        "content_type": s.getField("contentType"),
        "storage_class": s.getField("storageClass"),
        "time_created": iso_timestamp(s.getField("timeCreated")),
        "updated": iso_timestamp(s.getField("updated")),
        "md5_hash": md5,
        "md5_hex": F.lower(F.hex(F.try_to_binary(md5, F.lit("base64")))),
        "crc32c": s.getField("crc32c"),
    }
