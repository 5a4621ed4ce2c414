"""String helpers for user labels, login event formatting, and browser and country normalization."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatetally.functions.columns import ColumnOrName, as_column, regexp_extract_or_null

# Producers write the literal string "null", not SQL NULL, for an unknown country.
UNKNOWN_COUNTRY = "null"

# Display format for a consumed login event: country, user id, epoch seconds, browser.
EVENT_FORMAT = (
    "login_event_value record %s: user_id: %s\n\ttimestamp: %s\n\tbrowser_info: %s\n"
)


def user_label(user_id: ColumnOrName) -> Column:
    """Format a user id as the label used in JSON logins: 7 becomes ``user7``."""
    return F.concat(F.lit("user"), as_column(user_id).cast("string"))


def user_number(label: ColumnOrName) -> Column:
    """Parse the 32-bit id from a label such as ``user7``; return NULL for any other text."""
    return regexp_extract_or_null(label, r"^user(\d+)\z").try_cast("int")


def event_text(
    country: ColumnOrName,
    user_id: ColumnOrName,
    epoch_seconds: ColumnOrName,
    browser: ColumnOrName,
) -> Column:
    """Format a login event as human-readable, multiline text."""
    return F.format_string(EVENT_FORMAT, country, user_id, epoch_seconds, browser)


def decode_utf8(payload: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, returning NULL if they are invalid."""
    return F.try_validate_utf8(as_column(payload).cast("string"))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def browser_name(browser: ColumnOrName) -> Column:
    """Return the trimmed browser name without its version."""
    return F.trim(F.substring_index(browser, "/", 1))


def browser_family(browser: ColumnOrName) -> Column:
    """Return the trimmed browser name without its version, with ASCII letters lowercased."""
    return ascii_lower(browser_name(browser))


def names_a_place(country: ColumnOrName) -> Column:
    """Check that a country is neither blank nor the ``UNKNOWN_COUNTRY`` sentinel."""
    return ~F.lower(F.trim(country)).isin("", UNKNOWN_COUNTRY)


def place(country: ColumnOrName) -> Column:
    """Normalize a country name by trimming, converting to Unicode NFC and lowercasing."""
    trimmed = F.trim(country)
    # Spark has no Unicode normalization function, but it bundles ICU. ASCII text is already in NFC form.
    normalized = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), trimmed, F.lit(False)
    )
    return F.lower(
        F.when(F.octet_length(country) > F.length(country), normalized).otherwise(
            trimmed
        )
    )
