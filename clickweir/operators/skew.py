"""Hot key detection and salted joins for skewed data.

A hot key has too many rows for one task. Hot keys are detected from a bounded sample, which only
affects how work is distributed: every row is processed, and no result depends on the sample.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.storage import is_local_mode

# At most one row in this many is sampled, so a small input has no hot keys.
ROWS_PER_DRAW = 4000
# A large input yields SAMPLES_PER_CORE samples per core. A key is hot if it has at least HOT_DRAWS
# samples, which corresponds to a quarter of the average number of rows per core.
SAMPLES_PER_CORE = 32
HOT_DRAWS = 8
MAX_DRAWS = 65536

POSITION_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def key_hash(keys: Sequence[str]) -> Column:
    """Return a hash of the key columns, or a constant if there are none."""
    return F.xxhash64(F.lit(0), *keys)


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of concurrent tasks, allowing for a cluster that has yet to scale up."""
    shuffle_partitions = (
        0
        if is_local_mode(spark)
        else int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def position(keys: Sequence[str], order: Sequence[str]) -> Column:
    """Return a struct that sorts rows by key hash, then by the ``order`` columns."""
    return F.struct(key_hash(keys).alias("_key"), *order)


def sample_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[Column | str],
    order: Sequence[str] = (),
) -> dict[int, list[str]]:
    """Map each hot key's ``key_hash`` to its sampled ``position`` values, sorted and JSON-encoded.

    Rows are sampled by hashing ``id_cols`` into a fixed number of buckets and keeping one row per
    bucket. This caps the sample at ``MAX_DRAWS`` rows in a single pass over an input of any size.
    Without key columns, all rows belong to one key that always counts as hot.
    """
    num_buckets = min(SAMPLES_PER_CORE * get_parallelism(df.sparkSession), MAX_DRAWS)
    sampled = (
        df.select(
            F.xxhash64(*id_cols).alias("ticket"),
            position(keys, order).alias("position"),
        )
        .filter(f"ticket % {ROWS_PER_DRAW} = 0")
        .groupBy(F.expr(f"pmod(hash(ticket), {num_buckets})"))
        .agg(F.expr("min_by(position, ticket) as position"))
        .orderBy("position")
        .select("position._key", F.to_json("position", POSITION_JSON_OPTIONS))
    )
    samples_by_key = defaultdict(list)
    for hashed_key, position_json in sampled.take(num_buckets):
        samples_by_key[hashed_key].append(position_json)
    return {
        key: samples
        for key, samples in samples_by_key.items()
        if len(samples) >= HOT_DRAWS or not keys
    }


def build_hot_key_condition(
    df: DataFrame, keys: Sequence[str], id_cols: Sequence[str]
) -> Column | None:
    """Return a condition that matches the rows of hot keys, or None if there are no hot keys."""
    hot_key_hashes = list(sample_hot_keys(df, keys, id_cols))
    return key_hash(keys).isin(hot_key_hashes) if hot_key_hashes else None


class SaltedJoin:
    """A skew-aware join of ``facts`` on ``keys`` to lookup tables with few rows per key.

    A hot key's fact rows are spread over about as many salts as the key has samples, and only hot
    keys' lookup rows are replicated. Without hot keys, this is a regular join. The ``by`` columns
    (all columns by default) must uniquely identify the fact rows within a key.
    """

    def __init__(self, facts: DataFrame, keys: Sequence[str], by: Sequence[str] = ()):
        self._facts = facts
        self._keys = list(keys)
        self._by = by or facts.columns
        self._keys_by_salts = defaultdict(list)
        for hashed_key, samples in sample_hot_keys(
            facts, keys, [*keys, *self._by]
        ).items():
            self._keys_by_salts[2 ** len(samples).bit_length()].append(hashed_key)

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join the fact rows to ``lookup``, salting any hot keys."""
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(f"a salted join cannot be a {how} join")
        if not self._keys_by_salts:
            return self._facts.join(lookup, self._keys, how)
        num_salts = F.lit(1)
        for count, hashed_keys in self._keys_by_salts.items():
            num_salts = F.when(key_hash(self._keys).isin(hashed_keys), count).otherwise(
                num_salts
            )
        salted_facts = self._facts.withColumn(
            "_salt", F.pmod(F.hash(*self._by), num_salts)
        )
        replicated_lookup = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_facts.join(replicated_lookup, [*self._keys, "_salt"], how).drop(
            "_salt"
        )
