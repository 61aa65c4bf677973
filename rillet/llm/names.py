"""How documents are told apart."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def document_name() -> Column:
    """doc_id, or for a row without one a number made from its text.

    Such numbers lie above any ordinary id; rows without doc_id and with equal
    texts share one.
    """
    return F.coalesce("doc_id", F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62))
