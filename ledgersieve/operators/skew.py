"""Hot key detection and skew-tolerant joins."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from ledgersieve.sources.storage import collect_single_row, checkpoint_df
from ledgersieve.tuning import (
    broadcast_threshold_bytes,
    num_shuffle_partitions,
    task_rows,
)

# Expected number of sampled rows for a key at the hot key threshold. A key twice that size is missed
# with a probability below 1e-25.
_SAMPLE_HITS = 200
# The Bloom filter is a table of 64-bit words. These are the broadcast memory cost and key capacity per word.
_BYTES_PER_WORD = 64
_KEYS_PER_WORD = 4


@dataclass(frozen=True)
class HotKeys:
    """The values of ``columns`` that have too many rows for one task, stored as 64-bit hashes.

    Callers process hot and regular keys with different but equivalent plans, so neither sampling
    noise nor a hash collision can affect the result.
    """

    columns: tuple[str, ...]
    hashes: tuple[int, ...]

    def holds(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return expr(
            f"{_key_hash(self.columns)} IN ({', '.join(f'{value}L' for value in self.hashes)})"
        )


def _key_hash(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{name}`' for name in columns)})"


def find_hot_keys(
    df: DataFrame, keys: Mapping[str, Sequence[str]]
) -> dict[str, HotKeys]:
    """Detect hot values for several named keys from a single sample. Keys with no hot values are omitted.

    A value is hot if it would fill half a shuffle partition on its own, so there are at most about
    two per partition regardless of table size.
    """
    spark = df.sparkSession
    row_count = df.count()
    threshold = max(task_rows(spark), row_count / (2 * num_shuffle_partitions(spark)))
    if row_count <= threshold:
        return {}
    fraction = min(1.0, _SAMPLE_HITS / threshold)
    map_entries = ", ".join(
        f"'{name}', {_key_hash(columns)}" for name, columns in keys.items()
    )
    hot_key_rows = (
        df.select(*sorted({name for columns in keys.values() for name in columns}))
        .sample(fraction, seed=0)
        .selectExpr(f"explode(map({map_entries})) AS (name, hash)")
        .groupBy("name", "hash")
        .count()
        .filter(col("count") > threshold * fraction)
        .collect()
    )
    return {
        name: HotKeys(tuple(columns), hot_hashes)
        for name, columns in keys.items()
        if (
            hot_hashes := tuple(
                sorted(row.hash for row in hot_key_rows if row.name == name)
            )
        )
    }


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, using null-safe equality.

    The lookup's size is estimated first. A small lookup is broadcast to avoid shuffling ``rows``. A large
    one uses a sort-merge join, with hot keys salted across all partitions. ``how`` is
    ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    spark = rows.sparkSession
    lookup = checkpoint_df(lookup)
    if _size_in_bytes(lookup) <= broadcast_threshold_bytes(spark):
        return join_null_safe(rows, broadcast(lookup), keys, how)

    hot_keys = find_hot_keys(rows, {"key": keys}).get("key")
    if hot_keys is None:
        return join_null_safe(rows, lookup.hint("merge"), keys, how)
    num_salts = num_shuffle_partitions(spark)
    salted_df = rows.withColumn(
        "_salt", when(hot_keys.holds(), spark_partition_id() % num_salts).otherwise(0)
    )
    max_salt = when(hot_keys.holds(), num_salts - 1).otherwise(0)
    replicated_lookup = lookup.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    return join_null_safe(
        salted_df, replicated_lookup.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def narrow_to_keys(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``rows`` with a semi join on the keys in ``wanted``, if those keys fit in a broadcast.

    This is only an optimization. Unmatched rows may remain, so callers must not rely on their removal.
    """
    key_hash = expr(_key_hash(keys))
    hashes = checkpoint_df(wanted.select(key_hash.alias("_wanted")).distinct())
    if _size_in_bytes(hashes) > broadcast_threshold_bytes(rows.sparkSession):
        return rows
    return rows.join(broadcast(hashes), key_hash == col("_wanted"), "left_semi")


def split_by_bloom_filter(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible key matches with ``wanted`` and definite non-matches, shuffling neither.

    The Bloom filter is capped to fit in a broadcast, so more keys only raise the false positive rate.
    """
    num_words = max(
        1,
        min(
            wanted.count() // _KEYS_PER_WORD,
            broadcast_threshold_bytes(rows.sparkSession) // _BYTES_PER_WORD,
        ),
    )
    word_index = expr(f"pmod({_key_hash(keys)}, {num_words})")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({_key_hash(keys)}, {shift}) & 63))"
            for shift in (46, 52, 58)
        )
    )
    bloom = checkpoint_df(
        wanted.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
    )
    joined_df = rows.join(broadcast(bloom), word_index == col("_word"), "left")
    may_match = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined_df.filter(may_match).drop(*bloom.columns), joined_df.filter(
        ~may_match
    ).drop(*bloom.columns)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on shared column names using null-safe equality."""
    right_aliases = {name: f"_right_{name}" for name in keys}
    join_condition = expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def _size_in_bytes(df: DataFrame) -> int:
    """Estimate the in-memory hash table size of a DataFrame of scalars, strings and arrays."""
    size_exprs = [str(32 + 16 * len(df.schema))]
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            size_exprs.append(f"coalesce(2L * octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, ArrayType) and isinstance(
            field.dataType.elementType, StructType
        ):
            size_exprs.append(
                f"coalesce(2L * octet_length(to_json(`{field.name}`)), 0)"
            )
        elif isinstance(field.dataType, ArrayType):
            size_exprs.append(f"coalesce(8L * array_size(`{field.name}`), 0)")
    return collect_single_row(
        df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0) AS size")
    ).size
