"""Article URLs built from film titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Article path the URLs point at; the original job used the public
# encyclopedia's English article path.
DEFAULT_PREFIX = "https://wiki.example.org/wiki/"


def title_url(title: Column, prefix: str = DEFAULT_PREFIX) -> Column:
    """Prefix plus the title with every ' ' as '_'; nothing else changes. Null title, null URL."""
    return F.concat(F.lit(prefix), F.replace(title, F.lit(" "), F.lit("_")))


def percent_encoded_url(title: Column, prefix: str = DEFAULT_PREFIX) -> Column:
    """Like :func:`title_url`, then every UTF-8 byte other than A-Z a-z 0-9 - . _ ~ as %XX.

    Done JVM-side: the title's UTF-8 bytes are hex-encoded, split into bytes
    and each byte outside the unreserved set gets a '%' prefix.
    """
    path = F.replace(title, F.lit(" "), F.lit("_"))
    hex_bytes = F.regexp_extract_all(F.hex(F.encode(path, "UTF-8")), F.lit("(..)"), 1)
    unreserved = "^(4[1-9A-F]|5[0-9A]|6[1-9A-F]|7[0-9A]|3[0-9]|2D|2E|5F|7E)$"
    encoded = F.transform(
        hex_bytes,
        lambda b: F.when(b.rlike(unreserved), F.decode(F.unhex(b), "UTF-8")).otherwise(F.concat(F.lit("%"), b)),
    )
    return F.when(title.isNotNull(), F.concat(F.lit(prefix), F.array_join(encoded, "")))
