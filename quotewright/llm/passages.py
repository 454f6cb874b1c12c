"""Deduplicate passages across documents.

Paragraphs are matched by MinHash LSH banding, verified by exact Jaccard similarity and clustered into
connected components. Only the earliest document in each cluster keeps its paragraphs.

Lines too short to be paragraphs are concatenated into passages, which are banded and verified the same way.
Passages overlap, so they are not clustered: transitive matches would spread from a duplicate into unique text.

Text pasted into the middle of a paragraph, or across several, produces no paragraph-level match. These
verbatim runs are detected with a sliding MinHash: each window of words is keyed by its minimizer, the
minimum hash of its shingles. Adjacent windows usually share a minimizer, so they are shuffled as one
segment, and individual windows are compared only where colliding segments differ.

All signatures and segments are computed in a single pass over the words. Most paragraphs and passages share
no band with any potential match and are filtered out after the first shuffle.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate, chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from quotewright.functions.columns import aggregate, evaluate_once, extend, project
from quotewright.llm.groups import (
    salted_join,
    merge_join,
    materialize,
    with_group_totals,
)
from quotewright.llm.near_copies import classify, find_earliest_matches
from quotewright.llm.shingles import MinHasher, RunHasher, Words
from quotewright.llm.texts import (
    lengths_to_bounds,
    batch_ranges,
    to_code_point_offsets,
    keyed_texts,
    to_list_array,
    concat_ranges,
    to_struct_array,
    make_text_udf,
    to_utf8_buffer,
)
from quotewright.session import with_defaults

_SLICE_BYTES = 1 << 20

# Approximate number of words hashed per batch. Passages overlap, so they can total many times the words in their text.
_SLICE_WORDS = 1 << 16

# Keep batches small: each task holds several off-heap copies of a batch, and idle Python workers retain that memory.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(_SLICE_BYTES)}

_OWNER_ID = f"coalesce(row_key.id, {2**63 - 1})"

_UNIT_FIELDS = {
    "line": "int32",
    "end": "int32",
    "bytes": "int32",
    "digest": "binary",
    "signature": "binary",
}
_SKETCH_SCHEMA = pa.schema(
    {
        "row_key": pa.struct({"id": pa.int64(), "hash": pa.int64()}),
        **_UNIT_FIELDS,
        "stretches": pa.list_(pa.struct({"least": pa.int64(), "content": pa.int64()})),
    }
)

_CLEANED_SCHEMA = "text string, spans array<struct<start: bigint, end: bigint>>, removed_chars bigint, repeated_chars bigint"


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.995,
) -> DataFrame:
    """Remove text from each document that also appears in an earlier document (one with a smaller id).

    This covers paragraphs (lines of at least `min_words` words) whose cluster includes an earlier document,
    passages from `find_similar_passages` with a near-duplicate in an earlier document, and runs of `min_words`
    words that appear verbatim in an earlier document. Duplicates within a document are kept.

    Returns every row with `doc_id`, `removed_chars`, `repeated_chars` (shared with any other document,
    whether removed or not), the removed `spans` as half-open (start, end) code point offsets, and the
    remaining `text`. Null text is treated as empty, and long texts are never truncated. Rows with the
    same id count as one document and are not deduplicated against each other; null ids sort last.
    """
    with with_defaults(docs.sparkSession, _SMALL_BATCH_CONF):
        sketches = sketch_texts(docs, min_words, threshold, shingle_words, recall)
        candidates = find_candidate_units(sketches, threshold, recall)
        lines = find_similar_paragraphs(
            docs, min_words, threshold, shingle_words, recall, candidates
        )
        passage_lines = find_similar_passages(
            docs, min_words, threshold, shingle_words, recall, candidates
        )
        lines = lines.drop("cluster").unionByName(passage_lines)
        lines = materialize(
            aggregate(lines, ["row_key"], lines="collect_set(struct(line, removed))")
        )
        runs = find_verbatim_runs(docs, min_words, sketches)
    runs = materialize(
        aggregate(runs, ["row_key"], runs="collect_list(struct(start, end, removed))")
    )
    annotated = merge_join(
        merge_join(keyed_texts(docs), lines, "row_key", "left"), runs, "row_key", "left"
    )
    is_unique = "lines IS NULL AND runs IS NULL"
    cleaned = make_text_udf(_remove_duplicate_spans, _CLEANED_SCHEMA, _SLICE_BYTES)(
        f"IF({is_unique}, NULL, text)", "lines", "runs"
    )
    return project(
        annotated.withColumn("cleaned", cleaned),
        "row_key.id AS doc_id",
        "cleaned.removed_chars",
        "cleaned.repeated_chars",
        "cleaned.spans",
        text=f"IF({is_unique}, text, cleaned.text)",
    )


def tune_bands(
    threshold: float, recall: float, max_hashes: int = 128
) -> tuple[int, int]:
    """Return the count and width of the widest LSH bands that reach `recall` for a pair at the similarity threshold."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the recall between 0 and 1"
        )
    for width in range(max_hashes, 0, -1):
        for n_bands in range(1, max_hashes // width + 1):
            if 1 - (1 - threshold**width) ** n_bands >= recall:
                return n_bands, width
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
    )


def sketch_texts(
    docs: DataFrame,
    min_words: int = 50,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.995,
) -> DataFrame:
    """Compute and materialize the sketches used by all duplicate searches, keyed by `row_key`.

    Each paragraph or passage gets a row with its first `line` (0-based), exclusive `end` line, `bytes`, `digest`
    and `signature`. One additional row per text holds its minimizer segments in `stretches`.
    """
    hasher = MinHasher(
        shingle_words, math.prod(tune_bands(threshold, recall)), 1, min_words
    )

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in batch_ranges(
                to_utf8_buffer(batch["text"])[1], _SLICE_BYTES
            ):
                rows = batch[start:end]
                words = Words(rows["text"])
                yield from _compute_unit_signatures(rows, words, hasher)
                yield _build_sketch_batch(
                    row_key=rows["row_key"],
                    stretches=_MinimizerRuns(words, min_words).summaries(),
                )

    return materialize(
        keyed_texts(docs).mapInArrow(
            sketch_partition, from_arrow_schema(_SKETCH_SCHEMA)
        )
    )


def find_candidate_units(
    sketches: DataFrame, threshold: float = 0.8, recall: float = 0.995
) -> DataFrame:
    """Return the paragraphs and passages from `sketch_texts` that share a band with another document or paragraph.

    Paragraph collisions within a document also count, since they may connect a cluster. Signatures are
    deduplicated before banding.
    """
    item_expr = "xxhash64(signature)"
    units = sketches.where("signature IS NOT NULL").select("row_key", *_UNIT_FIELDS)
    has_one_owner = f"min({_OWNER_ID}) = max({_OWNER_ID})"
    # Passages unique to one document share a collision group (`party`); every other signature gets its own group.
    group_expr = (
        f"IF({has_one_owner} AND min(end - line) > 1, min({_OWNER_ID}), {item_expr})"
    )
    signatures = aggregate(
        units,
        ["signature"],
        item=item_expr,
        party=group_expr,
        copies=f"IF({has_one_owner}, 1, count(*))",
    )
    bucketed = _make_lsh_bucketer(*tune_bands(threshold, recall), "party", "copies")(
        signatures
    )
    bucketed = extend(
        bucketed,
        mixed="min(party) OVER (PARTITION BY bucket) < max(party) OVER (PARTITION BY bucket)",
    )
    colliding = materialize(
        aggregate(
            bucketed.where("mixed OR copies > 1"), ["item"], group_size="max(copies)"
        )
    )
    return materialize(
        salted_join(
            extend(units, item=item_expr), colliding, "item", "row_key, line"
        ).select(*units.columns)
    )


def find_similar_paragraphs(
    docs: DataFrame,
    min_words: int = 50,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.995,
    candidates: DataFrame | None = None,
) -> DataFrame:
    """Return paragraphs whose cluster spans multiple documents: `row_key`, `line` (0-based), `cluster` and `removed`.

    Pass `candidates` to reuse the output of `find_candidate_units` computed with the same arguments.
    """
    if candidates is None:
        candidates = find_candidate_units(
            sketch_texts(docs, min_words, threshold, shingle_words, recall),
            threshold,
            recall,
        )
    n_bands, width = tune_bands(threshold, recall)
    lines = project(
        keyed_texts(docs), "row_key", r"posexplode(split(text, '\n')) AS (line, text)"
    )
    units = project(
        lines.where(f"octet_length(text) >= {2 * min_words - 1}"),
        "text",
        key="struct(row_key, line)",
    )
    hasher = MinHasher(shingle_words, n_bands * width, 1, min_words)
    signatures = project(
        candidates.where("end - line = 1"),
        "digest",
        "signature",
        "bytes",
        key="struct(row_key, line)",
    )
    clusters = classify(
        units,
        hasher,
        _make_lsh_bucketer(n_bands, width),
        threshold,
        count_links=False,
        signed=signatures,
    )
    duplicates = materialize(
        project(
            clusters.where("class_size > 1"), "key.*", cluster="class_key"
        ).distinct()
    )
    return _flag_cross_document_duplicates(duplicates, "cluster").select(
        "row_key", "line", "cluster", "removed"
    )


def find_similar_passages(
    docs: DataFrame,
    min_words: int = 50,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.995,
    candidates: DataFrame | None = None,
) -> DataFrame:
    """Return lines of passages with a near-duplicate in another document: `row_key`, `line` (0-based) and `removed`.

    Within a run of consecutive short lines, a passage is the shortest span of at least `min_words` words that
    starts or ends at a given line, a span between two blank lines, or the entire run. Passages are compared
    with each other and with paragraphs, and each distinct text is attributed to the earliest document that
    contains it. A line is returned once per passage. See `find_similar_paragraphs` for `candidates`.
    """
    if candidates is None:
        candidates = find_candidate_units(
            sketch_texts(docs, min_words, threshold, shingle_words, recall),
            threshold,
            recall,
        )
    n_bands, width = tune_bands(threshold, recall)
    lines_expr = r"split(text, '\n')"
    passage_expr = r"array_join(slice(lines, span[0] + 1, span[1] - span[0]), '\n')"

    texts = keyed_texts(docs)
    units = extend(candidates, span="array(line, end)", owner=_OWNER_ID)
    digest_aggs = {
        "signature": "first(signature)",
        "bytes": "max(bytes)",
        "sought": "max(span[1] - span[0] > 1)",
    }
    deduplicated = aggregate(
        units, ["digest"], origin="min(struct(owner, row_key, span))", **digest_aggs
    )
    items = materialize(
        project(
            deduplicated,
            "digest",
            "origin.*",
            *digest_aggs,
            item="monotonically_increasing_id()",
        )
    )

    def with_text(item_buckets: DataFrame) -> DataFrame:
        item_spans = merge_join(
            item_buckets, items.select("item", "row_key", "span"), "item"
        )
        spans_by_row = aggregate(
            item_spans, ["row_key"], wanted="collect_list(struct(item, seats, span))"
        )
        doc_lines = evaluate_once(
            merge_join(texts, spans_by_row, "row_key").dropDuplicates(["row_key"]),
            lines=lines_expr,
        )
        return project(
            project(doc_lines, "lines", "inline(wanted)"),
            "item",
            "seats",
            text=passage_expr,
        )

    assign_buckets = _make_lsh_bucketer(n_bands, width, "owner", "bytes", "sought")
    matches = find_earliest_matches(
        items, assign_buckets, with_text, shingle_words, threshold
    )
    matched_units = merge_join(
        units, merge_join(matches, items.select("item", "digest"), "item"), "digest"
    )
    matched_units = materialize(
        project(matched_units, "row_key", "span", removed="earliest < owner")
    )
    return project(
        matched_units,
        "row_key",
        "explode(sequence(span[0], span[1] - 1)) AS line",
        "removed",
    )


def find_verbatim_runs(
    docs: DataFrame, min_words: int = 50, sketches: DataFrame | None = None
) -> DataFrame:
    """Return runs of at least `min_words` words found in multiple documents: `row_key`, `start`, `end` and `removed`.

    Offsets are in bytes, and runs may overlap. Runs are compared by two 64-bit hashes of their words.
    Pass `sketches` to reuse the output of `sketch_texts` computed with the same `min_words`.
    """
    segments_udf = make_text_udf(
        lambda texts: _MinimizerRuns(Words(texts), min_words).summaries(),
        "array<struct<least: long, content: long>>",
        _SLICE_BYTES,
    )
    runs_udf = make_text_udf(
        lambda texts, selected_segments: _MinimizerRuns(Words(texts), min_words).runs(
            selected_segments
        ),
        "array<struct<least: long, content: long, section: int, start: long, end: long>>",
        _SLICE_BYTES,
    )
    texts = keyed_texts(docs)
    if sketches is None:
        sketches = materialize(
            texts.select("row_key", segments_udf("text").alias("stretches"))
        )
    segments = project(
        sketches, "row_key", "posexplode(stretches) AS (number, stretch)"
    )
    segments = segments.select("row_key", "number", "stretch.*")
    colliding = _flag_cross_document_duplicates(
        segments, "least", whole="min(content) = max(content)"
    )
    segments_by_row = materialize(
        aggregate(colliding, ["row_key"], wanted="collect_set(struct(number, whole))")
    )

    candidate_texts = merge_join(texts, segments_by_row, "row_key").dropDuplicates(
        ["row_key"]
    )
    runs = materialize(
        candidate_texts.select("row_key", runs_udf("text", "wanted").alias("runs"))
    )
    runs = _flag_cross_document_duplicates(
        project(runs, "row_key", "inline(runs)"), ["content", "least"]
    )
    # Runs that start in the same section of `min_words` words all overlap, so merge them into one.
    merged_runs = aggregate(
        runs, ["row_key", "section", "removed"], start="min(start)", end="max(end)"
    )
    return merged_runs.select("row_key", "start", "end", "removed")


def _make_lsh_bucketer(
    n_bands: int, width: int, *keep_cols: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that assigns each `item` one `bucket` per band of its `signature`, retaining `keep_cols`."""
    bucket_expr = f"xxhash64(band, substring(signature, band * {width} + 1, {width}))"
    return lambda df: project(
        extend(df, band=f"explode(sequence(0, {n_bands - 1}))"),
        "item",
        *keep_cols,
        bucket=bucket_expr,
    )


def _build_sketch_batch(**columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    """Build a record batch with the sketch schema, filling missing columns with nulls."""
    nulls = {
        field.name: pa.nulls(len(columns["row_key"]), field.type)
        for field in _SKETCH_SCHEMA
    }
    return pa.record_batch(nulls | columns, schema=_SKETCH_SCHEMA)


def _compute_unit_signatures(
    rows: pa.RecordBatch, words: Words, hasher: MinHasher
) -> Iterator[pa.RecordBatch]:
    """Compute the digest and MinHash signature of each paragraph and passage in a batch of tokenized texts."""
    data, text_bounds = to_utf8_buffer(rows["text"])
    newlines = np.flatnonzero(data == ord("\n"))
    line_starts = np.sort(np.concatenate([text_bounds, newlines + 1]))
    line_ends = np.sort(np.concatenate([text_bounds[1:], newlines]))
    line_bounds = np.searchsorted(newlines, text_bounds) + np.arange(len(text_bounds))
    word_offsets = np.searchsorted(words.starts, line_starts)

    word_counts = np.diff(word_offsets).tolist()
    spans_by_text = [
        _line_spans(word_counts[first:end], hasher.min_words)
        for first, end in pairwise(line_bounds.tolist())
    ]
    row_indices = np.repeat(np.arange(len(rows)), list(map(len, spans_by_text)))
    spans = (
        np.array(list(chain.from_iterable(spans_by_text)), np.int32).reshape(-1, 2).T
    )
    span_starts, span_ends = spans + line_bounds[row_indices]
    byte_sizes = (line_ends[span_ends - 1] - line_starts[span_starts]).astype(np.int32)
    units = {
        "row_key": rows["row_key"].take(row_indices),
        "line": spans[0],
        "end": spans[1],
        "bytes": byte_sizes,
    }

    starts = word_offsets[span_starts]
    lengths = word_offsets[span_ends] - word_offsets[span_starts]
    for first, end in batch_ranges(lengths_to_bounds(lengths), _SLICE_WORDS):
        word_hashes = words.hashes[
            starts[first] : word_offsets[span_ends[first:end].max()]
        ]
        digests, signatures = hasher.sign_runs(
            word_hashes, starts[first:end] - starts[first], lengths[first:end]
        ).flatten()
        chunk = {name: column[first:end] for name, column in units.items()}
        yield _build_sketch_batch(**chunk, digest=digests, signature=signatures)


def _line_spans(word_counts: list[int], min_words: int) -> list[tuple[int, int]]:
    """Return the half-open line range of each paragraph and passage, given the word count of each line."""
    word_offsets = [0, *accumulate(word_counts)]
    spans = set()
    for is_paragraph, run in groupby(
        (line for line, count in enumerate(word_counts) if count),
        lambda i: word_counts[i] >= min_words,
    ):
        run = list(run)
        if is_paragraph:
            spans.update((line, line + 1) for line in run)
        if is_paragraph or word_offsets[run[-1] + 1] - word_offsets[run[0]] < min_words:
            continue
        candidates = [(run[0], run[-1] + 1)]
        candidates += [
            (line, bisect_left(word_offsets, word_offsets[line] + min_words))
            for line in run
        ]
        candidates += [
            (
                bisect_right(word_offsets, word_offsets[line + 1] - min_words) - 1,
                line + 1,
            )
            for line in run
        ]
        starts = (line for line in run if line == run[0] or not word_counts[line - 1])
        candidates += zip(
            starts,
            (line + 1 for line in run if line == run[-1] or not word_counts[line + 1]),
            strict=True,
        )
        in_bounds = (
            (start, end)
            for start, end in candidates
            if run[0] <= start and end <= run[-1] + 1
        )
        spans.update(
            (start, end)
            for start, end in in_bounds
            if word_offsets[end] - word_offsets[start] >= min_words
        )
    return sorted(spans)


def _flag_cross_document_duplicates(
    df: DataFrame, key: str | list[str], **aggs: str
) -> DataFrame:
    """Return rows whose key occurs in multiple documents, flagged as `removed` in all but the earliest document."""
    df = extend(df, owner=_OWNER_ID)
    duplicates = with_group_totals(
        df,
        key,
        "row_key",
        "keeper < last",
        keeper="min(owner)",
        last="max(owner)",
        **aggs,
    )
    return extend(duplicates, removed="owner > keeper")


class _MinimizerRuns:
    """Segments of adjacent windows sharing a minimizer (`least`), with start words (`firsts`) and counts (`windows`)."""

    def __init__(self, words: Words, window_size: int):
        self.window = window_size
        self.words = words
        self.hasher = RunHasher(words.hashes)
        shingle_words = math.ceil(window_size / 3)
        positions = np.arange(max(len(self.words.starts) - shingle_words + 1, 0))
        minimizers = self.hasher(positions, positions + shingle_words).view(np.int64)
        n_covered = 1
        while step := min(n_covered, window_size - shingle_words + 1 - n_covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            n_covered = n_covered + step

        window_counts = np.maximum(self.words.counts - window_size + 1, 0)
        window_starts = concat_ranges(self.words.bounds[:-1], window_counts)
        text_bounds = lengths_to_bounds(window_counts)
        minimizers = minimizers[window_starts]
        splits = np.union1d(
            np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, text_bounds
        )
        self.least = minimizers[splits[:-1]]
        self.firsts = window_starts[splits[:-1]]
        self.windows = np.diff(splits)
        self.bounds = np.searchsorted(splits, text_bounds)

    def summaries(self) -> pa.Array:
        """Return the minimizer (`least`) and full `content` hash of each segment, grouped by text."""
        content_hashes = self.hasher(
            self.firsts, self.firsts + self.windows + self.window - 1
        )
        return to_list_array(
            to_struct_array(least=self.least, content=content_hashes.view(np.int64)),
            self.bounds,
        )

    def runs(self, selected_segments: pa.Array) -> pa.Array:
        """Expand each text's (number, whole) segments into runs: a single run if `whole`, otherwise one per window."""
        segment_numbers, is_whole = (
            field.to_numpy(False) for field in selected_segments.flatten().flatten()
        )
        segments_per_text = selected_segments.value_lengths().to_numpy()
        segment_indices = (
            np.repeat(self.bounds[:-1], segments_per_text) + segment_numbers
        )
        run_counts = np.where(is_whole, 1, self.windows[segment_indices])
        starts = concat_ranges(self.firsts[segment_indices], run_counts)
        ends = (
            starts
            + self.window
            + np.repeat(self.windows[segment_indices] - run_counts, run_counts)
        )
        bounds = lengths_to_bounds(run_counts)[lengths_to_bounds(segments_per_text)]
        text_offsets = np.repeat(self.words.text_bounds[:-1], np.diff(bounds))
        positions = starts - np.repeat(self.words.bounds[:-1], np.diff(bounds))
        run_structs = to_struct_array(
            least=np.repeat(self.least[segment_indices], run_counts),
            content=self.hasher(starts, ends).view(np.int64),
            section=(positions // self.window).astype(np.int32),
            start=self.words.starts[starts] - text_offsets,
            end=self.words.ends[ends - 1] - text_offsets,
        )
        return to_list_array(run_structs, bounds)


def _remove_duplicate_spans(
    texts: pa.Array, lines: pa.Array, runs: pa.Array
) -> pa.Array:
    cleaned_texts = [b""] * len(texts)
    spans = [np.empty((0, 2), np.int64)] * len(texts)
    removed_chars, repeated_chars = np.zeros((2, len(texts)), np.int64)
    for row in np.flatnonzero(np.logical_or(lines.is_valid(), runs.is_valid())):
        data = np.frombuffer(texts[row].as_buffer(), np.uint8)
        starts, ends, is_removed = _get_duplicate_spans(data, lines[row], runs[row])
        removed_spans = _merge_spans(starts[is_removed], ends[is_removed])
        spans[row], repeated_spans = to_code_point_offsets(
            data, removed_spans, _merge_spans(starts, ends)
        )
        cleaned_texts[row] = b"".join(np.split(data, removed_spans.ravel())[::2])
        removed_chars[row], repeated_chars[row] = (
            np.diff(spans[row]).sum(),
            np.diff(repeated_spans).sum(),
        )
    start, end = np.concatenate(spans).T
    return to_struct_array(
        text=pa.array(cleaned_texts, pa.string()),
        spans=to_list_array(
            to_struct_array(start=start, end=end),
            lengths_to_bounds(list(map(len, spans))),
        ),
        removed_chars=removed_chars,
        repeated_chars=repeated_chars,
    )


def _get_duplicate_spans(
    data: np.ndarray, lines: pa.Scalar, runs: pa.Scalar
) -> list[np.ndarray]:
    """Return the starts, ends and removal flags of a text's duplicate spans. Line spans include the trailing newline."""
    span_arrays = []
    if lines.is_valid:
        line_numbers, is_removed = (
            field.to_numpy(False) for field in lines.values.flatten()
        )
        line_bounds = np.concatenate(
            [[0], np.flatnonzero(data == ord("\n")) + 1, [len(data)]]
        )
        span_arrays.append(
            (line_bounds[line_numbers], line_bounds[line_numbers + 1], is_removed)
        )
    if runs.is_valid:
        span_arrays.append([field.to_numpy(False) for field in runs.values.flatten()])
    return [np.concatenate(parts) for parts in zip(*span_arrays, strict=True)]


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans into disjoint (start, end) rows."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return np.column_stack([starts[is_boundary[:-1]], ends[is_boundary[1:]]])
