"""Filter wide rows by key at scan time to avoid shuffling them."""

from functools import cached_property
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.joins import BROADCAST_KEYS, sized_for_join
from starmill.session import materialize

# Size of the bitmaps produced by Spark's bitmap_construct_agg.
BLOCK_BITS = 32_768
BITS_PER_KEY = 16
MAX_FILTER_BYTES = 128 << 20
KEYS_PER_TASK = 100_000


class KeyBloomFilter:
    """A blocked Bloom filter over distinct keys, for filtering rows at scan time without a shuffle.

    The filter is broadcast and capped at ``max_bytes``. Exceeding its capacity only raises the
    false positive rate; there are never false negatives.

    Pass ``count`` if the keys are already materialized, to avoid materializing them again.
    """

    def __init__(
        self,
        keys: DataFrame,
        max_bytes: int = MAX_FILTER_BYTES,
        *,
        count: int | None = None,
    ):
        self._hash = F.xxhash64(*keys.columns)
        hashes = keys.select(self._hash.alias("hash"))
        if count is None:
            hashes = materialize(hashes)
            count = hashes.count()
        count = max(count, 1)
        self._blocks = max(min(count * BITS_PER_KEY, max_bytes * 8) // BLOCK_BITS, 1)
        self._probes = min(max(self._blocks * BLOCK_BITS // count // 2, 1), 4)
        block, bits = self._place(F.col("hash"))
        # Size partitions by key count: hashes are exploded later, so shuffle size is misleading.
        num_partitions = min(ceil(count / KEYS_PER_TASK), self._blocks)
        self._bitmaps = (
            hashes.repartition(num_partitions, block)
            .select(block.alias("block"), F.explode(F.array(*bits)).alias("bit"))
            .groupBy("block")
            .agg(F.bitmap_construct_agg("bit").alias("bitmap"))
        )

    def _place(self, key_hash: Column) -> tuple[Column, list[Column]]:
        probes = [F.xxhash64(key_hash, F.lit(probe)) for probe in range(self._probes)]
        return F.pmod(key_hash, self._blocks), [
            F.pmod(probe, BLOCK_BITS) for probe in probes
        ]

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches."""
        block, bits = self._place(F.col("hash"))
        might_match = F.col("bitmap").isNotNull()
        for bit in bits:
            byte = F.col("bitmap").substr(
                F.shiftright(bit, 3).cast("int") + 1, F.lit(1)
            )
            might_match &= (
                F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int"))
                == 1
            )
        packed = df.select(F.struct("*").alias("row"), self._hash.alias("hash"))
        probed = packed.withColumn("block", block).join(
            F.broadcast(self._bitmaps), "block", "left"
        )
        return probed.filter(might_match).select("row.*"), probed.filter(
            ~might_match
        ).select("row.*")

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return the rows that may match a key, including false positives."""
        return self.split(df)[0]


class KeySet:
    """Materialized distinct keys for filtering a much larger table. Null keys never match.

    Small key sets are broadcast. For larger ones a ``KeyBloomFilter`` is broadcast instead, and
    only candidate rows are shuffled for the exact join. Pass ``count`` to skip counting the keys.
    """

    def __init__(
        self,
        keys: DataFrame,
        max_broadcast: int = BROADCAST_KEYS,
        *,
        count: int | None = None,
    ):
        self._keys = keys
        self.names = keys.columns
        self.count = keys.count() if count is None else count
        self._max_broadcast = max_broadcast
        self._are_few = self.count <= max_broadcast

    @cached_property
    def _filter(self) -> KeyBloomFilter:
        return KeyBloomFilter(self._keys, count=self.count)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi join)."""
        return self._join(
            df if self._are_few else self._filter.candidates(df), "left_semi"
        )

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (anti join)."""
        if self._are_few:
            return self._join(df, "left_anti")
        candidates, unmatched = self._filter.split(df)
        return unmatched.unionByName(self._join(candidates, "left_anti"))

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        aliases = [f"_wanted_{name}" for name in self.names]
        keys = sized_for_join(
            self._keys.toDF(*aliases), self.count, self._max_broadcast
        )
        conditions = [
            F.col(name) == keys[alias] for name, alias in zip(self.names, aliases)
        ]
        return df.join(keys, conditions, how)
