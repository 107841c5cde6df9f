"""Look up a batch of keys in a large Parquet table without a full scan.

The table is sorted by a string key and written with small pages and a Bloom filter per row group. A lookup pushes its
keys down to the scan as literals so that Parquet can skip data: statistics and Bloom filters prune row groups with no
matching keys, and the page index narrows the rest to one page per key. The number of rows read therefore scales with
the batch size rather than the table size.
"""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, array, expr, left, lit

from deedflow.scaling.joins import broadcast_bytes, lookup_join
from deedflow.settings import MAX_LOOKUP_KEYS, PAGE_ROWS
from deedflow.sources.storage import materialize_with_metrics

LOOKUP_KEY = "lookup_key"

# Spark pushes down IN lists up to this length value by value. For longer lists, the page index sees only min and max.
_LIST_LENGTH_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"
_LIST_LENGTH = 256
_MAX_RANGES = 32
_PREFIX_LENGTHS = (1, 2, 3, 4, 6, 8)
_APPROX_DISTINCT_RSD = 0.15


def get_lookup_write_options(spark: SparkSession) -> dict[str, str]:
    """Return the Parquet write options for a table sorted by ``LOOKUP_KEY``."""
    page_rows = str(PAGE_ROWS.of(spark))
    return {
        "compression": "zstd",
        "parquet.page.row.count.limit": page_rows,
        "parquet.page.size.row.check.min": page_rows,
        # Every lookup key probes a row group's Bloom filter, so the false positive rate must be far lower than usual.
        "parquet.block.row.count.limit": "65536",
        f"parquet.bloom.filter.enabled#{LOOKUP_KEY}": "true",
        f"parquet.bloom.filter.fpp#{LOOKUP_KEY}": "0.0000001",
        f"parquet.bloom.filter.candidates.number#{LOOKUP_KEY}": "9",
        "parquet.bloom.filter.adaptive.enabled": "true",
        f"parquet.enable.dictionary#{LOOKUP_KEY}": "false",
    }


class KeyLookup:
    """Finds rows matching the keys in a batch's ``column``. The ``rows`` attribute is the materialized batch.

    A batch with more than ``spark.deedflow.maxLookupKeys`` rows would read most pages in its key ranges anyway. In
    that case, the table is filtered to a few key ranges and then semi-joined with the keys.
    """

    def __init__(self, rows: DataFrame, column: str = LOOKUP_KEY) -> None:
        prefix_counts = (
            approx_count_distinct(left(column, lit(length)), _APPROX_DISTINCT_RSD)
            for length in _PREFIX_LENGTHS
        )
        metrics = {
            "count": F.count("*"),
            "bytes": broadcast_bytes(rows.select(column)),
            "prefixes": array(*prefix_counts),
        }
        self.rows, stats = materialize_with_metrics(rows, "batch", **metrics)
        self._keys = self.rows.select(column)
        self._key_bytes = stats["bytes"]
        self._is_listed = stats["count"] <= MAX_LOOKUP_KEYS.of(rows.sparkSession)
        if self._is_listed:
            self._listed = sorted(
                set(self._keys.select(F.hex(column)).dropna().toArrow()[0].to_pylist())
            )
        else:
            valid_lengths = [
                length
                for length, count in zip(_PREFIX_LENGTHS, stats["prefixes"])
                if count <= _MAX_RANGES
            ]
            by_prefix = self._keys.dropna().groupBy(
                left(column, lit(max(valid_lengths, default=0)))
            )
            self._ranges = [
                bounds
                for _, *bounds in by_prefix.agg(
                    F.hex(F.min(column)), F.hex(F.max(column))
                ).collect()
            ]

    def find(self, table: DataFrame) -> DataFrame:
        """Return the rows of a Parquet table that match one of the keys."""
        [column] = self._keys.columns
        if self._is_listed:
            key_chunks = batched(
                self._listed, _ensure_in_pushdown_limit(table.sparkSession)
            )
            return table.filter(
                _any_of(
                    [
                        f"{_range_predicate_sql(column, keys)} AND {_in_predicate_sql(column, keys)}"
                        for keys in key_chunks
                    ]
                )
            )
        candidates = table.filter(
            _any_of([_range_predicate_sql(column, bounds) for bounds in self._ranges])
        )
        return lookup_join(
            candidates,
            self._keys,
            [column],
            "left_semi",
            spread_by=table.columns,
            size=self._key_bytes,
        )


def _ensure_in_pushdown_limit(spark: SparkSession) -> int:
    """Return the maximum IN list length, raising the session's pushdown threshold unless it is explicitly set."""
    if spark.conf.get(_LIST_LENGTH_SETTING, None) is None:
        spark.conf.set(_LIST_LENGTH_SETTING, _LIST_LENGTH)
    return int(spark.conf.get(_LIST_LENGTH_SETTING)) or _LIST_LENGTH


def _string_literal_sql(hex_value: str) -> str:
    return f"CAST(X'{hex_value}' AS string)"


def _range_predicate_sql(column: str, sorted_keys: Sequence[str]) -> str:
    return f"{column} >= {_string_literal_sql(sorted_keys[0])} AND {column} <= {_string_literal_sql(sorted_keys[-1])}"


def _in_predicate_sql(column: str, keys: Sequence[str]) -> str:
    return f"{column} IN ({', '.join(map(_string_literal_sql, keys))})"


def _any_of(conditions: Sequence[str]) -> Column:
    while len(conditions) > 1:
        conditions = [f"({' OR '.join(pair)})" for pair in batched(conditions, 2)]
    return expr(conditions[0] if conditions else "false")
