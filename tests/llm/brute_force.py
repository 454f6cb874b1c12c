"""Brute-force near-duplicate detection by comparing all pairs."""

from collections import defaultdict
from itertools import combinations


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def build_shingles(text: str | None, size: int = 5) -> set[tuple]:
    words = split_words(text)
    return (
        {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, 1))
        }
        if words
        else set()
    )


def build_similarity_graph(texts: list[str | None]) -> dict[int, set[int]]:
    """Map each text's index to the indices of other texts with a Jaccard similarity of at least 4/5."""
    shingle_sets = [build_shingles(text) for text in texts]
    graph = defaultdict(set)
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right)):
            if 9 * len(left & right) >= 4 * (len(left) + len(right)):
                graph[i].add(j)
                graph[j].add(i)
    return graph


def find_connected_component(start: int, graph: dict[int, set[int]]) -> set[int]:
    visited, stack = set(), [start]
    while stack:
        if (node := stack.pop()) not in visited:
            visited.add(node)
            stack += graph[node]
    return visited
