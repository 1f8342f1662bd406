"""Join a large table to a derived lookup table whose size is only known at runtime."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.llm.columns import document_key
from clickweir.operators.skew import SaltedJoin
from clickweir.storage import materialize

# Maximum size of a broadcast table, measured as serialized JSON.
MAX_BROADCAST_BYTES = 32 * 2**20


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``facts`` to ``lookup``, materializing the lookup first to pick a strategy by its size.

    A small lookup is broadcast to avoid shuffling the facts. Otherwise both sides are shuffled, and
    fact rows with hot keys are salted by the ``spread_by`` columns, if given.
    """
    lookup = materialize(lookup)
    size_bytes = (
        lookup.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if size_bytes <= MAX_BROADCAST_BYTES:
        return facts.join(F.broadcast(lookup), list(keys), how)
    if spread_by:
        return SaltedJoin(facts, keys, spread_by).join(lookup, how)
    return facts.join(lookup, list(keys), how)


def keyed_documents(docs: DataFrame) -> DataFrame:
    """Return each row as a ``document`` struct and its join ``key``, avoiding column name clashes."""
    return docs.select(F.struct("*").alias("document"), document_key().alias("key"))
