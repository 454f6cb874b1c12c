"""Jaccard similarity self-join on word shingles, using an LSH forest (Bawa et al., 2005).

A document's MinHash signature defines one path in each of several tries, stored as rows sorted by path.
In each trie, matching starts from the full path and shortens the prefix until a pair at the threshold
is found with the target recall, then shortens it further while the subtree stays small. Dense regions
therefore use the longest prefix that meets the recall target, while sparse regions miss almost no
pairs. All candidate pairs are then verified exactly.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from quotewright.functions.columns import extend, project
from quotewright.llm.groups import materialize, with_group_totals
from quotewright.llm.near_copies import classify
from quotewright.llm.shingles import MinHasher
from quotewright.llm.texts import filter_by_row_keys, keyed_texts

_LABEL_BYTES = 2

# Maximum subtree size to sort in a single task. Larger subtrees keep the prefix length set by the recall target.
_SORTED_ROWS = 512


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest of `trees` tries, each with `depth` levels.

    Prefixes are shortened, down to a minimum length of `shortest`, as long as at most `roomy` items match.
    """

    trees: int = 24
    depth: int = 8
    shortest: int = 3
    roomy: int = 8

    def recall(self, similarity: float, length: int) -> float:
        """Return the probability that two documents share a prefix of this length in at least one trie."""
        return 1 - (1 - similarity**length) ** self.trees

    def longest_prefix(self, threshold: float, target_recall: float) -> int:
        """Return the longest prefix length that meets the target recall for a pair at the threshold."""
        for length in range(self.depth, 0, -1):
            if self.recall(threshold, length) >= target_recall:
                return length
        raise ValueError(
            f"{self.trees} trees cannot reach a recall of {target_recall} at a similarity of {threshold}"
        )

    def matched_nodes(self, items: DataFrame, longest: int) -> DataFrame:
        """Return each item's assigned node (`bucket`) and prefix length (`matched`) in each trie."""
        path_bytes = self.depth * _LABEL_BYTES
        shortest = min(self.shortest, longest)
        leaves = extend(items, tree=f"explode(sequence(0, {self.trees - 1}))")
        leaves = project(
            leaves,
            "item",
            "tree",
            path=f"substring(signature, tree * {path_bytes} + 1, {path_bytes})",
        )
        leaves = extend(leaves, subtree=f"xxhash64(tree, {_prefix(shortest)})")
        leaves = with_group_totals(leaves, "subtree", "item", "group_size > 1")

        window = f"PARTITION BY subtree, IF(group_size > {_SORTED_ROWS}, item, NULL)"
        length_exprs = [
            f"IF(count(*) OVER ({window} ORDER BY {_prefix(length)} RANGE CURRENT ROW) <= {self.roomy}, {length}, NULL)"
            for length in range(shortest, longest)
        ]
        matched = f"IF(group_size > {_SORTED_ROWS}, {longest}, coalesce({', '.join([*length_exprs, str(longest)])}))"
        matched_df = extend(leaves, matched=matched)
        return materialize(
            project(
                matched_df,
                "item",
                "matched",
                bucket=f"xxhash64(tree, {_prefix('matched')})",
            )
        )


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.999,
    forest: LSHForest = LSHForest(),
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents by linking pairs whose word shingle sets have a Jaccard similarity of at least `threshold`.

    Returns one row per input row with `doc_id`, `class_id` (the minimum id in its connected component),
    `class_size`, `n_links` (the number of other similar rows), `copy_id` (the minimum id with identical
    words), `kept` (whether it is the cluster representative) and `row_key`. There are no false positives,
    and a pair exactly at the threshold is found with probability at least `recall`. If `count_links` is
    False, `n_links` is null and large groups of near-duplicates produce the same clusters at lower cost.

    Words are split on whitespace and are case-sensitive. A text shorter than `shingle_words` forms a single
    shingle; null or blank texts match nothing. Duplicate rows count as exact copies and get identical
    results, and null ids sort first. Texts are never truncated.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    max_prefix = forest.longest_prefix(threshold, recall)
    hasher = MinHasher(shingle_words, forest.trees * forest.depth, _LABEL_BYTES)
    keyed_df = keyed_texts(docs).withColumnRenamed("row_key", "key")
    return project(
        classify(
            keyed_df,
            hasher,
            lambda items: forest.matched_nodes(items, max_prefix),
            threshold,
            count_links,
        ),
        "key.id AS doc_id",
        "class_key.id AS class_id",
        "class_size",
        "n_links",
        copy_id="copy_key.id",
        kept="key = class_key",
        row_key="key",
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep one row per `jaccard_join` cluster, preserving all columns."""
    return filter_by_row_keys(
        docs,
        jaccard_join(docs, threshold, shingle_words, count_links=False).filter("kept"),
    )


def _prefix(length: int | str) -> str:
    return f"substring(path, 1, {length} * {_LABEL_BYTES})"
