"""Exact Jaccard similarity self-join on word n-grams, using vertical partitioning.

Shingles are 64-bit hashes, which gives them a global order. The hash space is range-partitioned
into fragments, which splits each document's shingle set into segments. Overlaps are computed per
fragment and then summed per pair, so no task needs a whole set.

Candidate pairs come from prefix filtering: two similar sets must share one of their rarest
shingles. Most sets have enough unique shingles at the start of the hash space to be pruned by
counting that range alone. There is no sampling or capping, and identical sets are deduplicated
before the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.names import quote_identifiers
from tierline.llm import arrays
from tierline.llm.corpus import Corpus, freeing_shuffles
from tierline.llm.texts import TextBuffer, iter_document_batches
from tierline.operators.graph import connected_components
from tierline.operators.skew import (
    HotKeys,
    lookup_join,
    salted_join,
    with_key_aggregates,
)
from tierline.staging import materialize, materialize_and_count, release

# The first counting pass covers a hash range this many times larger than a prefix requires.
_COUNTED_PREFIX_RATIO = Fraction(5, 3)
_LEAST_HASH, _HASH_COUNT = -(1 << 63), 1 << 64


def cluster_near_duplicates(
    documents: DataFrame, words: int = 5, similarity: float = 0.8, fragments: int = 8
) -> DataFrame:
    """Cluster near-duplicate documents into connected components of the similarity graph.

    Returns ``doc_id, n_shingles, component_id``, where ``component_id`` is the smallest document
    id in the component.

    A document's shingle set contains its distinct n-grams of ``words`` words, after ASCII
    lowercasing; a shorter text is a single shingle. Two documents share an edge if their Jaccard
    similarity is at least ``similarity``, which is checked with exact integer arithmetic.

    A cluster is never expanded into all of its pairs. Members are first compared with two pivots,
    and the remaining candidate pairs are verified only if they are not already connected.

    Null, empty or blank texts have an empty set and match nothing. Texts are never truncated. Rows
    with a null id are dropped, and duplicate ids keep the text that sorts last. Other columns are
    ignored. Empty input produces empty output.
    """
    with freeing_shuffles(documents.sparkSession):
        join = _PrefixFilterJoin(
            documents, _Shingler(words, Fraction(str(similarity)), fragments)
        )
        pivot_pairs = materialize(join.pivot_pairs())
        edges = materialize(join.links(pivot_pairs))
        components, node_count = _find_components(edges)
        remaining_pairs, count = materialize_and_count(
            join.unconnected_pairs(components, node_count).join(
                pivot_pairs, ["a", "b"], "anti"
            )
        )
        if count:
            new_edges, count = materialize_and_count(join.links(remaining_pairs))
            if count:
                components, node_count = _find_components(edges.union(new_edges))
        join.close()
        release(pivot_pairs, remaining_pairs, edges)
    members = _with_components(join.members, "representative", components, node_count)
    return members.selectExpr("doc_id", "n_shingles", "component AS component_id")


def find_similar_pairs(
    documents: DataFrame, words: int = 5, similarity: float = 0.8, fragments: int = 8
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from documents to sets.

    The first DataFrame has ``a, b, overlap, similarity``. The second has
    ``doc_id, n_shingles, representative``, where the representative is the smallest id with the
    same set and identifies that set in the pairs.

    Matching and edge cases are as in ``cluster_near_duplicates``. Prefer that function for large
    clusters, since the number of pairs is quadratic in the cluster size.
    """
    with freeing_shuffles(documents.sparkSession):
        join = _PrefixFilterJoin(
            documents, _Shingler(words, Fraction(str(similarity)), fragments)
        )
        edges = materialize(join.links(join.candidate_pairs()))
        join.close()
    return edges, join.members


def drop_near_duplicates(documents: DataFrame, **options: float) -> DataFrame:
    """Keep the full row with the smallest id in each cluster from ``cluster_near_duplicates``."""
    documents = Corpus.of(documents).documents
    clusters = cluster_near_duplicates(documents, **options)
    duplicates, count = materialize_and_count(
        clusters.filter("doc_id != component_id").select("doc_id")
    )
    deduped = lookup_join(
        documents, duplicates, ["doc_id"], "anti", scatter_by=[], lookup_rows=count
    )
    return deduped.select(*quote_identifiers(documents.columns))


@dataclass(frozen=True)
class _Shingler:
    words: int
    similarity: Fraction
    fragments: int

    def __post_init__(self) -> None:
        if self.words < 1 or self.fragments < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "Words and fragments must be positive, and the similarity in (0, 1]"
            )

    @property
    def last_counted(self) -> int:
        """Inclusive upper bound of the hash range that is counted for all sets."""
        fraction = min(_COUNTED_PREFIX_RATIO * (1 - self.similarity), 1)
        return _LEAST_HASH + int(fraction * (_HASH_COUNT - 1))

    def prefix_length(self, size: int) -> int:
        """Return the maximum number of a set's shingles that a similar set can lack, plus one."""
        return (
            size + -size * self.similarity.numerator // self.similarity.denominator + 1
        )

    def sets(self, texts: TextBuffer) -> list[np.ndarray]:
        """Return the sorted, distinct shingles of each text."""
        texts = texts.lower_ascii()
        words = texts.words()
        hashes = texts.hashes(words)
        shingles = arrays.window_hashes(hashes, self.words).view(np.int64)
        sets = []
        for start, end in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
            if end - start >= self.words:
                sorted_shingles = np.sort(shingles[start : end - self.words + 1])
                sets.append(sorted_shingles[arrays.changes(sorted_shingles)])
            else:
                sets.append(
                    arrays.window_hashes(hashes[start:end], end - start).view(np.int64)
                )
        return sets

    def heads(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the size, digest and head of each shingle set.

        The head is the shingles in the counted hash range, extended to the prefix length if needed.
        """
        max_hash = self.last_counted
        for doc_ids, texts in iter_document_batches(batches):
            sets = self.sets(texts)
            heads = [
                s[: max(s.searchsorted(max_hash, "right"), self.prefix_length(len(s)))]
                for s in sets
            ]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "size": [len(s) for s in sets],
                    "digest": [xxhash.xxh3_128_digest(s) for s in sets],
                    "head": pa.array(heads, pa.list_(pa.int64())),
                }
            )

    def segments(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split each shingle set by hash range, yielding one row per non-empty segment."""
        step = _HASH_COUNT // self.fragments
        bounds = np.array(
            [_LEAST_HASH + step * i for i in range(1, self.fragments)], np.int64
        )
        for doc_ids, texts in iter_document_batches(batches):
            sets = self.sets(texts)
            sizes = np.array([len(s) for s in sets])
            shingles = np.concatenate(sets)
            row_ids = arrays.segment_ids(sizes)
            fragments = np.searchsorted(bounds, shingles)
            starts, lengths = arrays.runs(row_ids, fragments)
            offsets = arrays.lengths_to_offsets(lengths).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[row_ids[starts]],
                    "fragment": fragments[starts],
                    "size": sizes[row_ids[starts]],
                    "segment": pa.ListArray.from_arrays(offsets, shingles),
                }
            )


class _PrefixFilterJoin:
    """Similarity join over materialized prefixes and segments. Pairs have columns ``a < b``."""

    def __init__(self, documents: DataFrame, shingler: _Shingler) -> None:
        self._shingling = shingler
        texts = Corpus.of(documents).texts
        heads = materialize(
            texts.mapInArrow(
                shingler.heads,
                "doc_id long, size long, digest binary, head array<long>",
            )
        )
        aggs = [F.any_value(name).alias(name) for name in ("size", "head")]
        sets = materialize(
            heads.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), *aggs)
        )
        self.members = materialize(_assign_representatives(heads, sets))
        release(heads)
        candidates, count = materialize_and_count(self._hopeful(sets))
        release(sets)
        texts = lookup_join(
            texts, candidates, ["doc_id"], "semi", scatter_by=[], lookup_rows=count
        )
        self._segments = materialize(
            texts.mapInArrow(
                shingler.segments,
                "doc_id long, fragment long, size long, segment array<long>",
            )
        )
        self._prefixes = materialize(self._shared_prefixes(candidates))
        release(candidates)
        self._hot = HotKeys.find(self._prefixes, ["shingle"])

    def close(self) -> None:
        release(self._prefixes, self._segments)

    def links(self, pairs: DataFrame) -> DataFrame:
        """Sum the per-fragment overlaps and return the pairs that meet the similarity threshold."""

        def get_segments(side: str) -> DataFrame:
            return self._segments.toDF(
                side, "fragment", f"size_{side}", f"segment_{side}"
            )

        joined_a = salted_join(
            pairs, get_segments("a"), ["a"], HotKeys.find(pairs, ["a"]), ["b"]
        )
        hot_keys = HotKeys.find(pairs, ["b"])
        joined = salted_join(
            joined_a, get_segments("b"), ["b", "fragment"], hot_keys, ["a"]
        )
        partial_overlap = F.size(F.array_intersect("segment_a", "segment_b"))
        size_sum = (F.col("size_a") + F.col("size_b")).alias("sizes")
        totals = joined.groupBy("a", "b", size_sum).agg(
            F.sum(partial_overlap).alias("overlap")
        )
        overlap = F.col("overlap")
        size_sum = F.col("sizes")
        similarity = (overlap / (size_sum - overlap)).alias("similarity")
        return totals.filter(self._suffices(overlap, size_sum)).select(
            "a", "b", overlap, similarity
        )

    def candidate_pairs(self) -> DataFrame:
        """Return all pairs that pass the prefix filter."""
        entries = self._prefixes.withColumn("component", F.col("doc_id"))
        return materialize(self._across_components(entries, entries))

    def pivot_pairs(self) -> DataFrame:
        """Pair the documents that share a prefix shingle with up to two pivot documents.

        One pivot is the most typical document (fewest rarer shingles); the other is chosen by hash.
        """
        entry = F.struct("doc_id", "size", "left")
        num_rarer = F.col("size") - F.col("left")
        id_hash = F.xxhash64("doc_id")
        pivot_agg = F.array(
            F.min_by(entry, F.struct(num_rarer, id_hash)), F.min_by(entry, id_hash)
        )
        pivots = self._prefixes.groupBy("shingle").agg(pivot_agg.alias("pivots"))
        pivots = pivots.select(
            "shingle", F.explode(F.array_distinct("pivots")).alias("other")
        )
        joined = salted_join(self._prefixes, pivots, ["shingle"], self._hot, ["doc_id"])
        return _distinct_pairs(
            joined.filter(self._could_link).filter("doc_id != other.doc_id")
        )

    def unconnected_pairs(self, components: DataFrame, node_count: int) -> DataFrame:
        """Return the candidate pairs whose documents are in different components.

        At least one document of each pair is outside the largest component for the shared shingle,
        so only those documents are needed on the probe side of the join.
        """
        entries = _with_components(self._prefixes, "doc_id", components, node_count)
        counts = entries.groupBy("shingle", "component").count()
        largest = F.max_by("component", F.struct("count", "component")).alias("largest")
        largest = counts.groupBy("shingle").agg(
            largest, F.count("*").alias("components")
        )
        largest = largest.filter("components > 1")
        candidates = materialize(
            salted_join(entries, largest, ["shingle"], self._hot, ["doc_id"])
        )
        return self._across_components(
            candidates, candidates.filter("component != largest")
        )

    def _across_components(self, entries: DataFrame, probes: DataFrame) -> DataFrame:
        """Pair each probe with candidate entries in other components.

        Probes are filtered against distinct sizes and positions before joining back to documents.
        This avoids comparing a probe with every member of a large group that cannot match it.
        """
        join_keys = ["shingle", "size", "left"]
        other = F.struct("doc_id", "size", "left", "component").alias("other")
        probes = probes.select("shingle", other)
        distinct_keys = entries.select(*join_keys).distinct()
        joined = salted_join(probes, distinct_keys, ["shingle"], self._hot, ["other"])
        matches = joined.filter(self._could_link).join(entries, join_keys)
        return _distinct_pairs(matches.filter("component != other.component"))

    @property
    def _could_link(self) -> Column:
        """Positional filter: whether an entry can match ``other`` with no earlier shared shingle."""
        return self._suffices(
            F.least("left", "other.left"), F.col("size") + F.col("other.size")
        )

    def _suffices(self, overlap: Column, size_sum: Column) -> Column:
        numerator, denominator = self._shingling.similarity.as_integer_ratio()
        return overlap * denominator >= (size_sum - overlap) * numerator

    def _hopeful(self, sets: DataFrame) -> DataFrame:
        """Return ``doc_id, size`` for the sets whose heads do not rule out a match."""
        shared = _find_shared_shingles(sets, "head").groupBy("doc_id").count()
        sizes = sets.select("doc_id", "size", F.size("head").alias("head"))
        max_overlap = F.col("size") - F.col("head") + F.col("count")
        candidates = shared.join(sizes, "doc_id").filter(
            self._suffices(max_overlap, max_overlap + F.col("size"))
        )
        return candidates.select("doc_id", "size")

    def _shared_prefixes(self, sizes: DataFrame) -> DataFrame:
        """Return ``shingle, doc_id, size, left`` for each shared prefix shingle.

        ``left`` counts the remaining shingles in the set, including this one. Shingles unique to a
        set sort first and produce no pairs, so positions are counted back from the most frequent.
        """
        window = Window.partitionBy("doc_id").orderBy(F.desc("sets"), F.desc("shingle"))
        shared = _find_shared_shingles(self._segments, "segment")
        ranked = shared.withColumn("left", F.row_number().over(window))
        remaining = F.col("left").cast("long")
        prefixes = ranked.join(sizes, "doc_id").filter(
            self._suffices(remaining, remaining + F.col("size"))
        )
        return prefixes.select("shingle", "doc_id", "size", remaining.alias("left"))


def _distinct_pairs(entries: DataFrame) -> DataFrame:
    id_cols = ("doc_id", "other.doc_id")
    return entries.select(
        F.least(*id_cols).alias("a"), F.greatest(*id_cols).alias("b")
    ).distinct()


def _find_shared_shingles(sets: DataFrame, array_col: str) -> DataFrame:
    """Return ``doc_id, shingle, sets`` for shingles in ``array_col`` found in multiple sets."""
    exploded = sets.select("doc_id", F.explode(array_col).alias("shingle"))
    counted = with_key_aggregates(
        exploded, ["shingle"], scatter_by=["doc_id"], sets=F.count("*")
    )
    return counted.filter("sets > 1")


def _assign_representatives(heads: DataFrame, sets: DataFrame) -> DataFrame:
    representatives = sets.select("digest", F.col("doc_id").alias("first"))
    members = lookup_join(
        heads.drop("head"), representatives, ["digest"], scatter_by=["doc_id"]
    )
    representative = F.when(F.col("size") > 0, F.col("first")).otherwise(
        F.col("doc_id")
    )
    return members.select("doc_id", "size", representative).toDF(
        "doc_id", "n_shingles", "representative"
    )


def _find_components(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return ``doc_id, component`` for documents with at least one edge, and the row count."""
    components = connected_components(edges.select("a", "b"), max_remainder=0)
    components, count = materialize_and_count(components)
    min_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
    joined = lookup_join(
        components, min_ids, ["component"], scatter_by=["node"], lookup_rows=count
    )
    return joined.select("node", "smallest").toDF("doc_id", "component"), count


def _with_components(
    df: DataFrame, key: str, components: DataFrame, node_count: int
) -> DataFrame:
    """Add the ``component`` for the document id in ``key``. Isolated documents use their own id."""
    lookup = components.toDF(key, "component")
    other_cols = df.drop(key).columns
    joined = lookup_join(
        df, lookup, [key], "left", scatter_by=other_cols, lookup_rows=node_count
    )
    return joined.withColumn("component", F.coalesce("component", key))
