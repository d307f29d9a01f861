"""Filter documents by keys selected in other pipeline stages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# At 40 bytes per id and digest, this limits the broadcast to 20 MB.
MAX_BROADCAST_ROWS = 500_000


def text_digest(text: Column) -> Column:
    """Return the SHA-256 of ``text`` (null as empty). With ``doc_id``, it identifies a row even if ids repeat."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def filter_by_keys(
    documents: DataFrame, listed: DataFrame, n_keys: int, how: str
) -> DataFrame:
    """Keep (``"semi"``) or drop (``"anti"``) the documents matching the ``doc_id, digest`` keys in ``listed``.

    If ``n_keys`` is small enough, the keys are broadcast to avoid shuffling the text; otherwise a regular join is used.
    """
    keys = listed.select(
        F.col("doc_id").alias("doc_id"), F.col("digest").alias("digest")
    )
    condition = documents["doc_id"].eqNullSafe(keys["doc_id"]) & (
        text_digest(documents["text"]) == keys["digest"]
    )
    return documents.join(
        F.broadcast(keys) if n_keys <= MAX_BROADCAST_ROWS else keys, condition, how
    )
