"""Words of texts as bytes, and test items in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from .tables import column

# Digits, letters and everything beyond ASCII make up words; A-Z become a-z, all other bytes part words.
FORMS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()
BLOCK_BYTES = 8 << 20


def words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, with only A-Z in lower case; none for null."""
    return (text or "").encode().translate(FORMS).split()


def blocks(items: DataFrame, id_col: str, text_col: str, block_bytes: int = BLOCK_BYTES) -> Iterator[list[Row]]:
    """The rows (item_id, text) of a table of test items, block by block, each of about ``block_bytes`` of text.

    What a task or the driver holds of the items is thus bounded however many there are. An item
    is never cut. A table without rows gives one empty block.
    """
    rows = items.select(column(id_col).alias("item_id"), column(text_col).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = total // block_bytes + 1
    for block in range(count):
        yield rows.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block).collect()
