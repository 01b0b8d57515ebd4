"""Join helpers that broadcast only what is measured to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Largest table this library broadcasts to every task: its rows, and the bytes of
# text in them.  Other columns have a bounded width.
BROADCAST_ROWS = 200_000
BROADCAST_TEXT_BYTES = 32 << 20


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS,
                       max_text_bytes: int = BROADCAST_TEXT_BYTES) -> DataFrame:
    """``df`` marked for broadcast when neither its rows nor the text in them
    exceed the limits; otherwise unchanged, so the join shuffles both sides.
    Store ``df`` before calling: measuring it runs it once."""
    text_bytes = F.lit(0).cast("long")
    for f in df.schema:
        if isinstance(f.dataType, StringType):
            text_bytes = text_bytes + F.coalesce(F.octet_length(F.col(f"`{f.name}`")), F.lit(0))
    rows, size = df.agg(F.count(F.lit(1)), F.sum(text_bytes)).first()
    return F.broadcast(df) if rows <= max_rows and (size or 0) <= max_text_bytes else df
