"""The wire format of a log record: a JSON object with `timestamp`, `level` and `message`, keyed by timestamp."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweir.functions.times import is_valid_epoch

# The payload schema: field names and types. Other fields are ignored.
PAYLOAD_FIELDS = {"timestamp": "double", "level": "string", "message": "string"}

CORRUPT_RECORD_FIELD = "doubtful_payload"


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(payload.cast("string"))


def decode_json(text: Column, fields: Sequence[str] = tuple(PAYLOAD_FIELDS)) -> Column:
    """Parse JSON into a struct of `fields`, each null if missing or invalid. Malformed input never raises.

    The struct's extra `CORRUPT_RECORD_FIELD` holds the raw text if any part of it failed to parse.
    """
    schema = ", ".join(f"`{name}` {PAYLOAD_FIELDS[name]}" for name in fields)
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD}
    return F.from_json(text, f"{schema}, {CORRUPT_RECORD_FIELD} string", options)


def is_json_object(text: Column) -> Column:
    """Check whether `text` is one well-formed JSON object. This parses it, so use it only on possibly corrupt rows."""
    return F.coalesce(
        F.schema_of_variant(F.try_parse_json(text)).startswith("OBJECT"), F.lit(False)
    )


def encode_json(epoch_seconds: Column, level: Column, message: Column) -> Column:
    """Serialize a record as JSON. JSON has no NaN or infinity, so non-finite timestamps are omitted like nulls."""
    finite_time = F.when(F.abs(epoch_seconds) < float("inf"), epoch_seconds)
    return F.to_json(
        F.struct(
            finite_time.alias("timestamp"),
            level.alias("level"),
            message.alias("message"),
        )
    )


def encode_key(epoch_seconds: Column) -> Column:
    """Format epoch seconds as a fixed-point message key with one to six decimal places, or null if invalid."""
    decimal_string = (
        F.when(is_valid_epoch(epoch_seconds), epoch_seconds)
        .cast("decimal(16,6)")
        .cast("string")
    )
    return F.regexp_replace(decimal_string, r"0{1,5}$", "")


def message_fingerprint() -> Column:
    """Return a SHA-256 digest of a message's server id, key and payload. A resent message has the same digest."""
    # The length prefix distinguishes null from empty and makes the key/payload boundary unambiguous.
    columns = ("msg_key", "msg_value")
    header = (
        F.array("server_id", *(F.octet_length(name) for name in columns))
        .cast("string")
        .cast("binary")
    )
    return F.unhex(
        F.sha2(
            F.concat(header, *(F.coalesce(name, F.lit(b"")) for name in columns)), 256
        )
    )


def payload_size(payload: Column | str) -> Column:
    """Return the payload size in bytes, or 0 for null."""
    return F.coalesce(F.octet_length(payload), F.lit(0)).cast("long")
