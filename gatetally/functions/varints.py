"""SQL expressions for Avro's zigzag variable-length integers.

A varint stores seven bits per byte, least significant group first, and sets the continuation (high) bit on
every byte except the last. Spark SQL cannot index a binary value as numeric bytes, so five bytes at a time
are read as one big-endian integer, called a word here. Any int fits in one word and any long in two.

These functions take and return SQL strings: a record needs hundreds of operators, and building each
as a ``Column`` would cost a round trip to the JVM.
"""

from __future__ import annotations

WORD_BYTES = 5
_CONTINUATION_MASK = 0x80_80_80_80_80


def first_word(payload: str, position: str) -> str:
    """Read the first word of the varint at ``position``, zero-padding past the end of the payload."""
    first_byte = f"substring({payload}, {position}, 1)"
    # Fast path: nearly every string length fits in one byte, which needs no base conversion.
    single_byte_word = f"CAST(ascii(CAST({first_byte} AS STRING)) AS BIGINT) << 32"
    return f"coalesce(IF({first_byte} < X'80', {single_byte_word}, {_read_word(payload, position)}), 0L)"


def second_word(payload: str, position: str, word1: str) -> str:
    """Read the second word of the varint at ``position``, or zero if the varint ends in ``word1``."""
    next_word = _read_word(payload, f"{position} + {WORD_BYTES}")
    return f"IF(~{word1} & {_CONTINUATION_MASK} = 0, coalesce({next_word}, 0L), 0L)"


def width(word1: str, word2: str) -> str:
    """Compute the varint's length in bytes, or 11 if it does not terminate within the two words."""
    return (
        f"(1 + {_count_continuation_bytes(word1)} + {_count_continuation_bytes(word2)})"
    )


def value(word1: str, word2: str) -> str:
    """Decode the zigzag varint in two words to a signed integer."""
    value_mask = f"(-1L >>> greatest(64 - 7 * {width(word1, word2)}, 0))"
    zigzag = f"(({_pack_7bit_groups(word1)} | ({_pack_7bit_groups(word2)} << 35)) & {value_mask})"
    return f"(({zigzag} >>> 1) ^ (({zigzag} << 63) >> 63))"


def exceeds_64_bits(byte_count: str, word2: str) -> str:
    """Check whether a varint overflows a long. The tenth byte may use only its lowest bit."""
    return f"({byte_count} >= {2 * WORD_BYTES} AND {word2} & 255 > 1)"


def encode(number: str, num_words: int) -> str:
    """Encode a number as a minimal-length binary varint. ``num_words`` is 1 for ints and 2 for longs."""
    long_value = f"CAST({number} AS BIGINT)"
    zigzag = f"(({long_value} << 1) ^ ({long_value} >> 63))"
    words = [_unpack_7bit_groups(f"({zigzag} >>> {35 * i})") for i in range(num_words)]
    hex_digits = " || ".join(
        f"lpad(hex({word}), {2 * WORD_BYTES}, '0')" for word in words
    )
    return f"substring(unhex({hex_digits}), 1, CAST((length(bin({zigzag})) + 6) DIV 7 AS INT))"


def _read_word(payload: str, position: str) -> str:
    hex_digits = f"hex(rpad(substring({payload}, {position}, {WORD_BYTES}), {WORD_BYTES}, X'00'))"
    return f"CAST(conv({hex_digits}, 16, 10) AS BIGINT)"


def _count_continuation_bytes(word: str) -> str:
    """Count the leading bytes of a word that have the continuation bit set."""
    terminated_mask = " | ".join(
        f"((~{word} & {_CONTINUATION_MASK}) >> {8 * i})" for i in range(WORD_BYTES)
    )
    return f"bit_count(({terminated_mask}) ^ {_CONTINUATION_MASK})"


def _pack_7bit_groups(word: str) -> str:
    groups = (
        f"((({word} >> {32 - 8 * i}) & 127) << {7 * i})" for i in range(WORD_BYTES)
    )
    return f"({' | '.join(groups)})"


def _unpack_7bit_groups(bits: str) -> str:
    def encode_byte(i: int) -> str:
        return (
            f"((({bits} >>> {7 * i}) & 127) | IF({bits} >>> {7 * i + 7} = 0, 0, 128))"
        )

    return " | ".join(f"({encode_byte(i)} << {32 - 8 * i})" for i in range(WORD_BYTES))
