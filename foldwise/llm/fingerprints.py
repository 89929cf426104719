"""Bottom-k text fingerprints (Broder, 1997), implemented as native Spark SQL expressions.

A fingerprint is the sorted array of the k smallest distinct hashes of a text's shingles. The
fingerprint of a union is the bottom k of the individual fingerprints, so the parts of a document,
or all documents of a source, can be merged without rereading their text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.llm.expressions import column, bind_once, words

_MAX_HASH = (1 << 63) - 1


@dataclass(frozen=True)
class BottomK:
    """Builds fingerprints of `size` hashes over shingles of `shingle_words` lowercased words.

    Estimates are exact for sets with fewer than `size` shingles. For larger sets, the error is
    inversely proportional to the square root of `size`.
    """

    size: int = 128
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.size < 2 or self.shingle_words < 1:
            raise ValueError(
                "a fingerprint needs at least two hashes, and a shingle one word"
            )

    def of_text(self, text: Column) -> Column:
        """Compute the fingerprint of a complete text.

        A text shorter than the shingle length counts as one shingle. A text that is null or has no
        words gets an empty fingerprint.
        """
        return bind_once(
            words(F.lower(text)), lambda tokens: self._of_words(tokens, F.lit(True))
        )

    def merge(self, first: Column, second: Column) -> Column:
        """Merge two fingerprints into the fingerprint of the union of their shingle sets."""
        return self._bottom(F.concat(first, second))

    def distinct_count(self, fingerprint: Column) -> Column:
        """Estimate the number of distinct shingles from the k-th smallest hash."""
        hash_space_fraction = self._horizon(fingerprint) / 2.0**64 + 0.5
        num_hashes = F.size(fingerprint)
        return F.when(num_hashes < self.size, num_hashes.cast("double")).otherwise(
            (self.size - 1) / hash_space_fraction
        )

    def resemblance(self, first: Column, second: Column) -> Column:
        """Estimate the Jaccard similarity of two fingerprints. Returns 1 if both are empty."""

        def estimate_jaccard(counts: Column) -> Column:
            union_size = counts["first"] + counts["second"] - counts["shared"]
            return F.when(union_size == 0, 1.0).otherwise(
                F.try_divide(counts["shared"], union_size)
            )

        return bind_once(self._compare(first, second), estimate_jaccard)

    def containment(self, part: Column, whole: Column) -> Column:
        """Estimate the fraction of the shingles in `part` that also occur in `whole`.

        Returns 1 if `part` is empty, and null if `whole` is so much larger that no hash of `part`
        falls within its fingerprint's range.
        """
        estimate = bind_once(
            self._compare(part, whole),
            lambda counts: F.try_divide(counts["shared"], counts["first"]),
        )
        return F.when(F.size(part) == 0, 1.0).otherwise(estimate)

    def fingerprint(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add `fingerprint` and the estimated `n_shingles` to every row, without a shuffle.

        Identical texts, including duplicate rows, get identical fingerprints. Null text is treated
        as empty. Existing columns with the same names are replaced.
        """
        fingerprinted_df = docs.withColumn(
            "fingerprint", self.of_text(column(text_col))
        )
        return fingerprinted_df.withColumn(
            "n_shingles", self.distinct_count(F.col("fingerprint"))
        )

    def merge_groups(
        self,
        df: DataFrame,
        group_cols: Sequence[str],
        fingerprint_col: str = "fingerprint",
    ) -> DataFrame:
        """Return `group_cols` and the merged `fingerprint` of each group, for groups of any size.

        Each task emits only its local bottom k per group. Null keys form their own group, and null
        fingerprints are treated as empty.
        """
        hash_window = Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))
        return (
            df.select(
                F.struct(*map(column, group_cols)),
                F.explode_outer(column(fingerprint_col)),
            )
            .toDF("key", "hash")
            .distinct()
            .withColumn("rank", F.row_number().over(hash_window))
            .filter(F.col("rank") <= self.size)
            .groupBy("key")
            .agg(F.sort_array(F.collect_list("hash")).alias("fingerprint"))
            .select("key.*", "fingerprint")
        )

    def merge_parts(
        self,
        parts: DataFrame,
        id_col: str = "doc_id",
        order_col: str = "part",
        text_col: str = "text",
    ) -> DataFrame:
        """Return the id and `fingerprint` of documents stored as parts split at word boundaries.

        Each part is extended with the words that immediately follow it, so the result matches the
        full text's fingerprint without collecting that text into one row. Ties on `order_col` are
        broken by the parts' words.
        """
        overlap = self.shingle_words - 1
        doc_window = Window.partitionBy("id").orderBy("order", "words")
        prefixes = F.collect_list(F.slice("words", 1, overlap))
        next_words = F.flatten(
            prefixes.over(doc_window.rowsBetween(1, max(overlap, 1)))
        )
        tokenized_df = parts.select(
            column(id_col), column(order_col), words(F.lower(column(text_col)))
        )
        tokenized_df = tokenized_df.toDF("id", "order", "words")
        extended_df = tokenized_df.filter(F.size("words") > 0).select(
            "id",
            F.concat("words", F.slice(next_words, 1, overlap)).alias("words"),
            (F.row_number().over(doc_window) == 1).alias("is_start"),
        )
        fingerprinted_df = extended_df.select(
            "id", self._of_words(F.col("words"), F.col("is_start"))
        )
        all_ids_df = tokenized_df.select("id", F.lit(None))
        merged_df = self.merge_groups(
            fingerprinted_df.union(all_ids_df).toDF("id", "fingerprint"), ["id"]
        )
        return merged_df.toDF(id_col, "fingerprint")

    def _of_words(self, tokens: Column, is_start: Column) -> Column:
        """Fingerprint a word array. A partial shingle counts only at the start of a text."""
        num_shingles = F.greatest(
            F.size(tokens) - self.shingle_words + 1,
            (is_start & (F.size(tokens) > 0)).cast("int"),
        )
        return bind_once(
            F.transform(tokens, lambda word: F.xxhash64(word)),
            lambda hashes: self._bottom(
                F.transform(
                    F.slice(hashes, 1, num_shingles),
                    lambda first_hash, i: F.xxhash64(
                        first_hash,
                        *(
                            F.get(hashes, i + offset)
                            for offset in range(1, self.shingle_words)
                        )
                    ),
                )
            ),
        )

    def _bottom(self, hashes: Column) -> Column:
        return F.slice(F.sort_array(F.array_distinct(hashes)), 1, self.size)

    def _horizon(self, fingerprint: Column) -> Column:
        """Return the hash threshold up to which the fingerprint contains every hash of its set."""
        return F.coalesce(F.get(fingerprint, self.size - 1), F.lit(_MAX_HASH))

    def _compare(self, first: Column, second: Column) -> Column:
        """Count the `shared` hashes, and each fingerprint's hashes within the other's threshold."""

        def count_within_threshold(hashes: Column, other: Column) -> Column:
            return F.size(F.filter(hashes, lambda x: x <= self._horizon(other)))

        return bind_once(
            F.array(first, second),
            lambda pair: F.struct(
                F.size(F.array_intersect(pair[0], pair[1])).alias("shared"),
                count_within_threshold(pair[0], pair[1]).alias("first"),
                count_within_threshold(pair[1], pair[0]).alias("second"),
            ),
        )


def to_hex(fingerprint: Column) -> Column:
    """Encode a fingerprint as a string with 16 hexadecimal digits per hash."""
    hex_hashes = F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0"))
    return F.lower(F.array_join(hex_hashes, ""))


def from_hex(hex_string: Column) -> Column:
    """Decode a fingerprint encoded by `to_hex`."""
    hex_hashes = F.regexp_extract_all(hex_string, F.lit(".{16}"), 0)
    return F.transform(hex_hashes, lambda x: F.conv(x, 16, -10).cast("long"))
