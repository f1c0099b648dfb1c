"""SpotSigs fingerprints, implemented with built-in DataFrame functions only.

Stop words such as articles indicate natural prose and are rare in menus and advertisements. A spot
signature is such an anchor word followed by a short chain of content words, and a text's
fingerprint is the set of its signatures (Theobald, Siddharth and Paepcke, "SpotSigs: Robust and
Efficient Near Duplicate Detection in Large Web Collections", 2008).
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenmeans.llm.columns import hex64, let, text_or_empty
from evenmeans.llm.components import with_components
from evenmeans.llm.joins import lookup_join
from evenmeans.sources.folders import checkpoint

# Articles, auxiliary verbs and other frequent function words in four languages.
STOP_WORDS = {
    "de": "auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "en": "a an and are as at be by for from has have in is it of on that the this to was with",
    "es": "con de del el en es la las los no para por que se un una y",
    "fr": "dans de des du en est et la le les par pour que qui sur un une",
}

# Tolerance for floating-point error in threshold comparisons.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SpotSignatureExtractor:
    """Extract signatures: an anchor plus `chain_length` content words at a stride of `distance`.

    Where anchors are too sparse to represent a text, every content word also starts a chain. This
    fallback applies to each gap of more than `max_gap` words without an anchor, and to the whole
    text if its anchors yield fewer than `min_signatures` distinct signatures.
    """

    anchors: frozenset[str] = frozenset(" ".join(STOP_WORDS.values()).split())
    distance: int = 2
    chain_length: int = 3
    max_gap: int = 12
    min_signatures: int = 5

    def __post_init__(self):
        if self.distance < 1 or self.chain_length < 1:
            raise ValueError("distance and chain_length must be at least 1")
        if self.max_gap < 0 or self.min_signatures < 1:
            raise ValueError(
                "max_gap must be at least 0, and min_signatures at least 1"
            )

    def signatures(self, text: Column | str) -> Column:
        """Return a text's distinct signatures as a sorted, non-empty array of 64-bit hashes.

        Words are lowercased runs of letters, marks and digits, and chains are truncated at the end
        of the text. An anchor with an empty chain yields no signature. A text containing only
        anchors gets the hash of all its words as its only signature, and one without words gets the
        hash of the raw text. Null is treated as an empty text.
        """

        def is_anchor(word: Column) -> Column:
            return word.isin(sorted(self.anchors))

        def hash_chain(anchor: Column, content: Column, offset: Column) -> Column:
            steps = range(
                self.distance - 1, self.distance * self.chain_length, self.distance
            )
            return F.xxhash64(
                anchor, *(F.get(content, offset + step) for step in steps)
            )

        def hash_anchor_chains(
            words: Column, content: Column, offsets: Column
        ) -> Column:
            starts = F.filter(
                offsets, lambda pos: pos + self.distance <= F.size(content)
            )
            chains = F.transform(
                starts, lambda pos, n: hash_chain(words[pos + n], content, pos)
            )
            return F.array_distinct(chains)

        def add_fallback_chains(
            hashes: Column, content: Column, offsets: Column
        ) -> Column:
            max_gap = F.when(F.size(hashes) < self.min_signatures, 0).otherwise(
                self.max_gap
            )
            gaps = F.zip_with(
                F.concat(F.array(F.lit(0)), offsets),
                F.concat(offsets, F.array(F.size(content))),
                lambda start, end: F.when(
                    end - start > max_gap, F.sequence(start, end - 1)
                ),
            )
            starts = F.flatten(F.array_compact(gaps))
            chains = F.transform(
                starts, lambda pos: hash_chain(content[pos], content, pos + 1)
            )
            return F.concat(hashes, chains)

        def extract_from_content(words: Column, content: Column) -> Column:
            def hash_all_chains(offsets: Column) -> Column:
                chains = hash_anchor_chains(words, content, offsets)
                return let(
                    chains, lambda hashes: add_fallback_chains(hashes, content, offsets)
                )

            positions = F.array_compact(
                F.transform(words, lambda w, i: F.when(is_anchor(w), i))
            )
            # The n-th anchor is preceded by n anchors; all other preceding words are content words.
            content_offsets = F.transform(positions, lambda pos, n: pos - n)
            return (
                F.when(F.size(content) > 0, let(content_offsets, hash_all_chains))
                .when(F.size(words) > 0, F.array(F.xxhash64(words)))
                .otherwise(F.array(F.xxhash64(text_or_empty(text))))
            )

        def extract_from_words(words: Column) -> Column:
            content = F.filter(words, lambda word: ~is_anchor(word))
            return let(
                content,
                lambda content_words: extract_from_content(words, content_words),
            )

        words = F.regexp_extract_all(
            F.lower(text_or_empty(text)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
        )
        return F.sort_array(F.array_distinct(let(words, extract_from_words)))


def signatures_to_hex(signatures: Column) -> Column:
    """Encode a set of signatures as one string, with 16 hex digits per signature."""
    return F.array_join(F.transform(signatures, lambda signature: hex64(signature)), "")


def jaccard_similarity(left: Column, right: Column, at_least: float = 0.0) -> Column:
    """Compute the Jaccard similarity of two signature sets.

    The ratio of their sizes is an upper bound on the similarity. If it is below `at_least`, the
    comparison is skipped and the result is null.
    """
    sizes = F.size(left), F.size(right)
    intersection_size = F.size(F.array_intersect(left, right))
    jaccard = let(
        intersection_size, lambda overlap: overlap / (sizes[0] + sizes[1] - overlap)
    )
    return F.when(
        F.least(*sizes) >= F.greatest(*sizes) * (at_least - _EPSILON), jaccard
    )


def _build_postings(sets: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index in which any two similar sets share at least one posting list.

    Lists are keyed by set-size partition and signature. Sets two partitions apart cannot reach the
    threshold, so each set is indexed in its own partition and the next. Prefix filtering orders a
    set's signatures rarest first and keeps one more than the number allowed to go unmatched.
    Signatures unique to a set count toward its prefix but produce no postings, which prunes most
    sets entirely. `commoner` counts the set's signatures from the current one on, in that order.
    """
    entries = sets.select("node", "size", F.explode("signatures").alias("signature"))
    shared_signatures = checkpoint(
        entries.groupBy("signature").count().where("count > 1")
    )
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "signature")
    )
    partition = F.floor(F.log("size") / -math.log(threshold - 2 * _EPSILON))
    return (
        lookup_join(entries, shared_signatures, "signature", "inner")
        .withColumn("commoner", rank)
        .where(F.col("commoner") >= F.col("size") * (threshold - _EPSILON))
        .withColumn("partition", F.explode(F.array(partition, partition + 1)))
        .select(
            F.struct("partition", "signature").alias("list"), "node", "size", "commoner"
        )
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the edges for candidate pairs whose Jaccard similarity is at least `threshold`.

    Each candidate pairs a posting with an `other` from the same list. In the list of two sets'
    rarest shared signature, `commoner` bounds their overlap. Positional filtering prunes pairs
    whose bound is too low before any signatures are fetched.
    """
    min_overlap = (F.col("size") + F.col("other.size")) * (
        threshold / (1 + threshold) - _EPSILON
    )
    filtered = candidates.where(F.least("commoner", "other.commoner") >= min_overlap)
    endpoints = F.greatest("node", "other.node").alias("a"), F.least(
        "node", "other.node"
    ).alias("b")
    pairs = checkpoint(filtered.select(*endpoints).where("a != b").distinct())
    for endpoint in "ab":
        endpoint_sets = sets.select("node", "signatures").toDF(
            endpoint, f"of_{endpoint}"
        )
        pairs = lookup_join(pairs, endpoint_sets, endpoint, "inner")
    similarity = jaccard_similarity(F.col("of_a"), F.col("of_b"), threshold)
    return checkpoint(pairs.where(similarity >= threshold).select("a", "b"))


def _find_components(sets: DataFrame, threshold: float) -> DataFrame:
    """Find similarity graph components without comparing all pairs in a near-duplicate cluster.

    Each set is first compared with one pivot per posting list, which connects such clusters. Then
    only the sets outside a list's largest component are compared with the sets of other components
    in that list.
    """
    nodes = sets.drop("signatures", "size")
    postings = checkpoint(_build_postings(sets, threshold))
    sets = checkpoint(sets.join(postings, "node", "left_semi"))
    posting_cols = ("node", "size", "commoner")
    # Use the set with the fewest rare signatures as the pivot: it is closest to the cluster center.
    pivot = F.min(
        F.struct((F.col("size") - F.col("commoner")).alias("rarer"), *posting_cols)
    )
    pivots = checkpoint(postings.groupBy("list").agg(pivot.alias("other")))
    pivot_edges = _verify_candidates(
        lookup_join(postings, pivots, "list", "inner"), sets, threshold
    )

    components = with_components(
        sets.select("node", F.col("node").alias("least_id")), pivot_edges
    )
    postings = checkpoint(postings.join(components.drop("least_id"), "node"))
    sizes = postings.groupBy("list", "component_id").count()
    largest = checkpoint(
        sizes.groupBy("list").agg(F.max_by("component_id", "count").alias("main"))
    )
    remaining = lookup_join(postings, largest, "list").where("component_id != main")
    others = remaining.select(
        "list", F.struct(*posting_cols, "component_id").alias("other")
    )
    candidates = lookup_join(postings, checkpoint(others), "list", "inner")
    extra_edges = _verify_candidates(
        candidates.where("component_id != other.component_id"), sets, threshold
    )
    return with_components(nodes, pivot_edges.union(extra_edges))


def find_similarity_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    extractor: SpotSignatureExtractor | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each input row's `doc_id` and `class_id`, the smallest id in its connected component.

    Two texts match if the `jaccard_similarity` of their signatures is at least `threshold`. Pruning
    loses no matches. Null and empty texts match each other. Duplicate rows each get a result, and a
    class in which all ids are null has a null id. An empty input returns no rows.
    """
    if not 1e-3 <= threshold <= 1:
        raise ValueError("the threshold must be between 0.001 and 1")
    signatures = (
        (extractor or SpotSignatureExtractor()).signatures(text).alias("signatures")
    )
    digest = F.struct(
        *(F.xxhash64(F.lit(salt), "signatures").alias(salt) for salt in "ab")
    )
    fingerprints = docs.select(F.col(doc_id).alias("doc_id"), signatures)
    fingerprints = checkpoint(fingerprints.withColumn("digest", digest))
    sets = fingerprints.groupBy("digest").agg(
        F.min("doc_id").alias("least_id"), F.first("signatures").alias("signatures")
    )
    node_cols = {"node": F.monotonically_increasing_id(), "size": F.size("signatures")}
    classes = _find_components(checkpoint(sets.withColumns(node_cols)), threshold)
    classes = checkpoint(
        classes.select("digest", F.col("component_id").alias("class_id"))
    )
    return lookup_join(fingerprints.drop("signatures"), classes, "digest").select(
        "doc_id", "class_id"
    )
