"""Decoding of URL-encoded object keys from storage notices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_object_key(key: Column | str) -> Column:
    """Decode a URL-encoded key: '+' is a space and %XX escapes are UTF-8 bytes.

    A '%' that starts no escape stands for itself.
    """
    k = F.col(key) if isinstance(key, str) else key
    return F.try_url_decode(F.regexp_replace(k, "%(?![0-9A-Fa-f]{2})", "%25"))
