"""Scalar column functions: time parsing, number rules and the JSON codec."""

from sessionflow.functions.codec import decode_payload, encode_events, undecodable
from sessionflow.functions.parsing import (
    empty_to_null,
    event_instant,
    event_seconds,
    is_malformed_decimal,
    is_malformed_integer,
    is_malformed_time,
    parse_decimal,
    parse_integer,
    parse_price,
)

__all__ = [
    "decode_payload",
    "empty_to_null",
    "encode_events",
    "event_instant",
    "event_seconds",
    "is_malformed_decimal",
    "is_malformed_integer",
    "is_malformed_time",
    "parse_decimal",
    "parse_integer",
    "parse_price",
    "undecodable",
]
