"""Exact deduplication by chunk fingerprints, in pure Spark SQL.

Texts are split with content-defined chunking. Each distinct chunk is shuffled once to check for
fingerprint collisions. After that, a document is represented only by its recipe, the list of
its chunk identifiers, which is about 1% of its size.
"""

from pyspark.sql import DataFrame

from quotewright.functions.columns import aggregate, extend, project
from quotewright.llm.groups import materialize, with_group_totals
from quotewright.llm.texts import WHITESPACE, ROW_KEY, filter_by_row_keys

# A chunk ends after three bytes with these remainders modulo 6, which matches 1 in 216 positions.
_ANCHOR_REMAINDERS = (5, 2, 3)

# DuckDB reference query that computes the same duplicate groups from a `documents` view.
DUPLICATE_GROUPS_SQL = r"""
SELECT doc_id, first_value(doc_id) OVER preferred AS keep_id, count(*) OVER (PARTITION BY dense) AS group_size,
       row_number() OVER preferred = 1 AS kept, sha256(dense) AS text_sha256
FROM (SELECT *, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS dense FROM documents)
WINDOW preferred AS (PARTITION BY dense ORDER BY length(coalesce(text, '')) DESC, doc_id)
"""


def find_exact_duplicates(
    docs: DataFrame, min_chunk: int = 512, fingerprint_bits: int = 64
) -> DataFrame:
    """Group documents whose texts are identical after removing spaces, tabs and line breaks.

    Returns one row per input row with `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` (of the
    text without whitespace), `recipe` and `row_key`. Exactly one row per group is marked `kept`, even among
    identical rows: the one with the most code points, then the lowest id, with null ids last. A null
    text is treated as empty.

    Chunks range from `min_chunk` to 8 * `min_chunk` bytes, regardless of text length. Neither chunk size
    nor fingerprint width affects the result, because fingerprint collisions are resolved.
    """
    normalized_text = "coalesce(text, '')"
    for char in WHITESPACE:
        normalized_text = f"replace({normalized_text}, char({ord(char)}), '')"
    texts_df = project(
        docs, row_key=ROW_KEY, length="coalesce(length(text), 0)", dense=normalized_text
    )
    chunks = split_into_chunks("dense", min_chunk)
    fingerprint = f"shiftrightunsigned(xxhash64(chunk), {64 - fingerprint_bits})"

    recipes_df = materialize(
        project(
            texts_df,
            "row_key",
            "length",
            serial="monotonically_increasing_id()",
            text_sha256="sha2(dense, 256)",
            fingerprints=f"transform({chunks}, chunk -> {fingerprint})",
        )
    )
    chunks_df = project(texts_df, "row_key", f"posexplode({chunks}) AS (place, chunk)")
    chunks_df = extend(
        chunks_df, fingerprint=fingerprint, chunk="encode(chunk, 'ISO-8859-1')"
    )
    resolved_df = extend(
        _resolve_fingerprint_collisions(recipes_df, chunks_df),
        recipe="struct(fingerprints, variants)",
    )

    sort_key = "struct(-length AS shortness, row_key.id IS NULL AS unnamed, row_key.id AS doc_id, serial)"
    return project(
        with_group_totals(resolved_df, "recipe", "serial", best=f"min({sort_key})"),
        "row_key.id AS doc_id",
        "best.doc_id AS keep_id",
        "group_size",
        "serial = best.serial AS kept",
        "text_sha256",
        "recipe",
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as `kept`, with all their original columns."""
    return filter_by_row_keys(docs, find_exact_duplicates(docs).filter("kept"))


def split_into_chunks(text: str, min_chunk: int) -> str:
    """Split text into content-defined chunks. Bytes are decoded as Latin-1, so one anchor works for any script."""
    char_classes = (
        "".join(rf"\x{byte:02x}" for byte in range(remainder, 256, 6))
        for remainder in _ANCHOR_REMAINDERS
    )
    anchor = "".join(f"[{char_class}]" for char_class in char_classes)
    max_extra_bytes = 7 * min_chunk
    pattern = f"(?s).{{1,{min_chunk}}}+(?:.{{0,{max_extra_bytes - len(_ANCHOR_REMAINDERS)}}}?{anchor}|.{{0,{max_extra_bytes}}})"
    return f"regexp_extract_all(decode(binary({text}), 'ISO-8859-1'), r'{pattern}', 0)"


def _resolve_fingerprint_collisions(
    recipes_df: DataFrame, chunks_df: DataFrame
) -> DataFrame:
    """Add a `variants` column with an index that disambiguates each chunk whose fingerprint collides."""
    distinct_chunks_df = chunks_df.select("fingerprint", "chunk").distinct()
    collisions_df = materialize(
        distinct_chunks_df.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    if collisions_df.isEmpty():
        return extend(recipes_df, variants="CAST(NULL AS array<int>)")
    colliding_chunks_df = materialize(
        chunks_df.join(collisions_df, "fingerprint").distinct()
    )
    numbered_df = extend(
        colliding_chunks_df.select("fingerprint", "chunk").distinct(),
        variant="row_number() OVER (PARTITION BY fingerprint ORDER BY chunk)",
    )
    resolved_df = colliding_chunks_df.join(numbered_df, ["fingerprint", "chunk"])
    variants_df = aggregate(
        resolved_df,
        ["row_key"],
        variants="sort_array(collect_list(struct(place, variant))).variant",
    )
    return recipes_df.join(variants_df, "row_key", "left")
