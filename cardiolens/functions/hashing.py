"""Repeatable per-row hashes that do not depend on partitioning.

``tag_hash(tag, id)`` is the first 8 hex digits of the MD5 of the text
``"<tag>:<id>"``, read as an unsigned 32-bit integer. It drives both splits, so
a row's side never changes with file layout, partition count or re-runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tag_hash(tag: str, id_col: Column | str) -> Column:
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{tag}:"), c.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
