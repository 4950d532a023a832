"""Join a lookup table of unknown size to a fact table whose join keys may be heavily skewed."""

import copy
from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from lakesift.workspace import materialize_with_count, materialize_with_metrics

BROADCAST_BYTES = 64 * 1024 * 1024
ROWS_PER_SALT = 500_000
# Any key outside the 10,000 most frequent accounts for less than 1/10,000 of the fact rows.
MAX_HOT_KEYS = 10_000
_BYTES_PER_FIELD = 16


class Lookup:
    """A lookup table that is materialized and measured once, with its join strategy chosen by size.

    Tables up to ``BROADCAST_BYTES`` are broadcast to avoid shuffling the fact table. For larger tables, or
    when the session disables broadcasts, a salted shuffle join spreads each hot key across multiple tasks.
    """

    def __init__(self, df: DataFrame, **metrics: Column):
        """Materialize the table. Any extra aggregates are computed in the same pass and stored in ``measures``."""
        row_bytes = octet_length(struct("*").cast("string")) + _BYTES_PER_FIELD * len(
            df.columns
        )
        self.rows, self.measures = materialize_with_metrics(
            df, n_rows=count("*"), n_bytes=F.sum(row_bytes), **metrics
        )
        self.n_rows: int = self.measures["n_rows"]
        self.n_bytes: int = self.measures["n_bytes"] or 0

    @property
    def is_small(self) -> bool:
        """Return whether the table can be broadcast."""
        broadcast_disabled = self.rows.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        ).startswith("-")
        return not broadcast_disabled and self.n_bytes <= BROADCAST_BYTES

    def select(self, *columns: str) -> Self:
        """Select columns without recomputing the table."""
        return self._narrowed(self.rows.select(*columns))

    def where(self, condition: Column) -> Self:
        """Filter rows without recomputing the table."""
        return self._narrowed(self.rows.where(condition))

    def _narrowed(self, df: DataFrame) -> Self:
        """Return a copy backed by ``df``, reusing the metrics, which remain valid as upper bounds."""
        subset = copy.copy(self)
        subset.rows = df
        return subset

    def onto(
        self,
        fact_df: DataFrame,
        keys: str | Sequence[str],
        how: str = "inner",
        n_facts: str | None = None,
        **renames: str,
    ) -> DataFrame:
        """Join ``fact_df`` to the lookup table using an inner, left, semi or anti join.

        See ``salted_join`` for ``n_facts``. Other keyword arguments ``old="new"`` rename lookup columns before joining.
        """
        keys = [keys] if isinstance(keys, str) else list(keys)
        lookup_df = self.rows.withColumnsRenamed(renames)
        if self.is_small:
            return fact_df.join(broadcast(lookup_df), keys, how)
        return salted_join(fact_df, lookup_df, keys, how, n_facts=n_facts)


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    rows_per_salt: int = ROWS_PER_SALT,
    n_facts: str | None = None,
) -> DataFrame:
    """Run a shuffle join that salts the fact rows of hot keys and replicates their lookup rows for each salt.

    Only hot keys are replicated. A fact row's salt depends on its content and source partition, never on
    row order, so task retries assign the same salts and large numbers of duplicate rows are also spread out.
    If a lookup column holds the fact row count per key, pass its name as ``n_facts`` to avoid an extra scan.
    """
    key_schema = fact_df.select(*keys).union(lookup_df.select(*keys)).schema
    key_hash = xxhash64(*[col(key).cast(key_schema[key].dataType) for key in keys])
    source_df, row_count = (
        (lookup_df.where(col(n_facts) > rows_per_salt), F.max(n_facts))
        if n_facts
        else (fact_df, count("*"))
    )
    hot_keys, n_hot_keys = materialize_with_count(
        source_df.groupBy(key_hash.alias("_key_hash"))
        .agg(ceil(row_count / rows_per_salt).alias("_salts"))
        .where(col("_salts") > 1)
        .orderBy(desc("_salts"), "_key_hash")
        .limit(MAX_HOT_KEYS)
    )
    if not n_hot_keys:
        return fact_df.join(lookup_df.hint("merge"), list(keys), how)
    n_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_key_hash", key_hash).join(
            broadcast(hot_keys), "_key_hash", "left"
        )
        return joined.withColumn("_salt", salt).drop("_key_hash", "_salts")

    salted_facts = add_salt(
        fact_df, pmod(xxhash64(*fact_df.columns, spark_partition_id()), n_salts)
    )
    salted_lookup = add_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
    return salted_facts.join(salted_lookup.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )
