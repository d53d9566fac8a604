"""Matching and fingerprinting of log text."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_text(column: str, substring: str) -> Column:
    """Return whether the column contains the literal ``substring``, ignoring case for ASCII letters only.

    The JVM's ``(?i)`` flag has these semantics and avoids making a lowercased copy of each message.
    """
    return F.col(column).rlike("(?i)" + re.escape(substring))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters only. Pure ASCII strings use the faster built-in ``lower``."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def fingerprint(text: Column | str) -> tuple[Column, Column]:
    """Return a 128-bit hash as two columns, so that comparing strings shuffles only 16 bytes per value."""
    return F.xxhash64(text), F.xxhash64(F.lit(1), text)
