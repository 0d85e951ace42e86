"""Column expressions shared by the operators; all run inside Spark's codegen."""

from trendlens.functions.codec import decode_payload, encode_payload, payload_text
from trendlens.functions.numbers import div_round_half_even, round_decimal_half_even
from trendlens.functions.times import (
    WIRE_TIME_PATTERN,
    duration_micros,
    epoch_micros,
    floor_time,
    from_epoch_micros,
    parse_wire_time,
)

__all__ = [
    "WIRE_TIME_PATTERN",
    "decode_payload",
    "div_round_half_even",
    "duration_micros",
    "encode_payload",
    "epoch_micros",
    "floor_time",
    "from_epoch_micros",
    "parse_wire_time",
    "payload_text",
    "round_decimal_half_even",
]
