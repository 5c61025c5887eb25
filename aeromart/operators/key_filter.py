"""A Bloom filter that filters rows by key during the scan to reduce shuffle volume."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.sources.scratch import materialize

# Must be powers of two. With 64-bit words the filter takes 8 MB and has about 1% false positives at five million keys.
PAGES = 1 << 16
WORDS_PER_PAGE = 16


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter backed by a broadcast table of at most `PAGES` rows, regardless of the number of keys.

    There are no false negatives, and the false positive rate grows as the filter fills. Rows with equal keys always
    get the same result, and nulls compare equal.
    """

    pages: DataFrame
    keys: Sequence[str]

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> "KeyFilter":
        """Build a filter from all keys in `rows`."""
        return cls(_build_bloom_pages(rows.selectExpr(f"{_hash(keys)} AS _hash")), keys)

    @classmethod
    def of_repeated(cls, rows: DataFrame, keys: Sequence[str]) -> "KeyFilter":
        """Build a filter from the duplicate keys in `rows`."""
        hash_counts = (
            rows.selectExpr(f"{_hash(keys)} AS _hash").groupBy("_hash").count()
        )
        return cls(_build_bloom_pages(hash_counts.filter("count > 1")), keys)

    def stored(self) -> "KeyFilter":
        """Return a materialized copy of the filter for reuse across jobs."""
        return replace(self, pages=materialize(self.pages))

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._tested(rows, "inner").filter("_passes").drop("_passes")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter: the exact complement of `passing`."""
        return self._tested(rows, "left").filter("NOT _passes").drop("_passes")

    def _tested(self, rows: DataFrame, how: str) -> DataFrame:
        page, word, mask = _bit_address(_hash(self.keys))
        joined = rows.join(F.broadcast(self.pages), F.expr(f"{page} = _page"), how)
        return joined.selectExpr(
            "* EXCEPT (_page, _words)", f"({mask} & ~_words[{word}]) <=> 0 AS _passes"
        )


def _hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})"


def _bit_address(hash_expr: str) -> tuple[str, str, str]:
    """Return SQL expressions for a hash's page index, word index within the page, and three-bit mask."""
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    return (
        f"({hash_expr} & {PAGES - 1})",
        f"int(shiftright({hash_expr}, 32) & {WORDS_PER_PAGE - 1})",
        f"({mask})",
    )


def _build_bloom_pages(hashes: DataFrame) -> DataFrame:
    page, word, mask = _bit_address("_hash")
    addresses = hashes.selectExpr(
        f"{page} AS _page", f"{word} AS word", f"{mask} AS bits"
    )
    words = addresses.groupBy("_page", "word").agg(F.expr("bit_or(bits) AS bits"))
    word_exprs = ", ".join(
        f"bit_or(if(word = {index}, bits, 0L))" for index in range(WORDS_PER_PAGE)
    )
    return words.groupBy("_page").agg(F.expr(f"array({word_exprs}) AS _words"))
