"""Extract the main text of web pages by removing site boilerplate.

The first pass hashes every DOM subtree and counts, per host, the distinct pages and articles it occurs with.
The second pass removes recurring subtrees. Boilerplate that varies between pages, such as comments and adverts,
cannot be detected by frequency and is identified by its markup. Only hashes and sizes are stored between passes.
"""

import pyarrow as pa
from pyspark.sql import DataFrame

from quotewright.functions.columns import aggregate, extend, project
from quotewright.llm.groups import salted_join, merge_join, materialize
from quotewright.llm.html_page import Page
from quotewright.llm.texts import make_text_udf
from quotewright.settings import SHUFFLE_PARTITIONS

_HOST = r"coalesce(lower(regexp_extract(url, r'^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)', 1)), '')"
_PAGE_KEY = (
    "CAST(struct(page_id, xxhash64(url, html)) AS struct<id: string, hash: bigint>)"
)
_SLICE_BYTES = 2 << 20

# Above this ratio of shared to unique text, a page's unique text is treated as a date or byline, not an article.
_BYLINE_RATIO = 10

_OUTLINE_SCHEMA = "title bigint, wording bigint, all_chars bigint, subtrees array<struct<digest: bigint, chars: bigint>>"


def find_site_templates(
    pages: DataFrame, min_pages: int = 3, fixed_pages: int = 8, fixed_share: float = 0.8
) -> DataFrame:
    """Return the `common` and `fixed` subtree digests for each `page_key` that has a template.

    A subtree is common if it occurs with at least `min_pages` distinct articles on a host, regardless of the
    host's page count. Articles can legitimately share a sentence, so within an article only fixed subtrees count
    as boilerplate. A subtree is fixed if it occurs on at least `fixed_pages` distinct pages and at least
    `fixed_share` of the host's distinct pages. It is then also common, unless those pages all have the same text.
    Each page lists only its own subtrees, so row size does not grow with the size of the host.
    """
    outline_col = make_text_udf(_extract_outlines, _OUTLINE_SCHEMA, _SLICE_BYTES)(
        "html"
    )
    pages_with_host = project(pages, "html", page_key=_PAGE_KEY, host=_HOST).filter(
        "host != ''"
    )
    outlines = materialize(
        pages_with_host.withColumn("outline", outline_col).select(
            "page_key", "host", "outline.*"
        )
    )
    salt_expr = f"pmod(hash(page_key), {SHUFFLE_PARTITIONS.of(pages.sparkSession)})"
    outlines = extend(outlines, content="xxhash64(subtrees.digest)", lane=salt_expr)
    host_counts = materialize(
        aggregate(outlines, ["host"], group_size="count(DISTINCT content)")
    )

    page_subtrees = extend(
        project(outlines, "*", "inline(subtrees)"), subtree="struct(host, digest)"
    )
    subtree_counts = aggregate(
        page_subtrees,
        ["subtree"],
        pages="count(DISTINCT content)",
        lanes="collect_set(lane)",
    )
    recurring = materialize(
        _with_article_hash(
            _join_subtree_totals(
                page_subtrees,
                subtree_counts.filter(f"pages >= {min(min_pages, fixed_pages)}"),
            )
        )
    )

    agg_exprs = {
        "pages": "max(pages)",
        "articles": "count(DISTINCT article)",
        "varied": "min(wording) < max(wording)",
    }
    subtree_stats = extend(
        aggregate(recurring, ["subtree"], lanes="collect_set(lane)", **agg_exprs),
        host="subtree.host",
    )
    is_fixed = f"pages >= greatest({fixed_pages}, {fixed_share} * group_size)"
    is_common = f"articles >= {min_pages} OR (varied AND {is_fixed})"
    templates = project(
        salted_join(subtree_stats, host_counts, "host", "subtree"),
        "subtree",
        "lanes",
        common=is_common,
        fixed=is_fixed,
    )
    return aggregate(
        _join_subtree_totals(recurring, templates.filter("common OR fixed")),
        ["page_key"],
        common="collect_list(subtree.digest) FILTER (WHERE common)",
        fixed="collect_list(subtree.digest) FILTER (WHERE fixed)",
    )


def extract_main_text(pages: DataFrame, **thresholds: float) -> DataFrame:
    """Return each row's `page_id`, `url`, main `text` and `template_blocks` count.

    The text contains the article's blocks in page order, one per line, with character references decoded and
    whitespace collapsed. It is empty if there is no article or `html` is null. There is no limit on page length
    or nesting depth. A page whose URL has no host has no template. Duplicate pages count once towards a template
    but are each returned. `thresholds` are passed to `find_site_templates`.
    """
    keyed_pages = project(pages, "page_id", "url", "html", page_key=_PAGE_KEY)
    joined = merge_join(
        keyed_pages,
        materialize(find_site_templates(pages, **thresholds)),
        "page_key",
        "left",
    )
    extract_udf = make_text_udf(
        _extract_text_batch, "text string, template_blocks bigint", _SLICE_BYTES
    )
    return joined.withColumn("main", extract_udf("html", "common", "fixed")).select(
        "page_id", "url", "main.*"
    )


def _join_subtree_totals(page_subtrees: DataFrame, totals: DataFrame) -> DataFrame:
    """Join totals on `subtree`, salted by `lane` to avoid skew from frequent subtrees such as menus."""
    return merge_join(
        page_subtrees,
        extend(materialize(totals), lane="explode(lanes)").drop("lanes"),
        ["subtree", "lane"],
    )


def _with_article_hash(recurring: DataFrame) -> DataFrame:
    """Return each page's recurring subtrees with an `article` hash identifying the page's article.

    This is the hash of the page's text, unless almost none of that text is unique. Such a page is treated as a
    duplicate and identified by its title and least frequent text, so an article that appears in several layouts
    is not misclassified as a template.
    """
    pages = aggregate(
        recurring,
        ["page_key", "lane", "title", "wording", "all_chars"],
        subtrees="collect_set(struct(subtree, pages, chars))",
        rarest="min(struct(pages, -chars, subtree.digest)) FILTER (WHERE chars > 0)",
    )
    pages = extend(
        pages, shared="aggregate(subtrees.chars, 0L, (total, chars) -> total + chars)"
    )
    article_hash = f"IF({_BYLINE_RATIO} * (all_chars - shared) < shared, xxhash64(title, rarest), wording)"
    return project(
        extend(pages, article=article_hash),
        "page_key",
        "lane",
        "wording",
        "article",
        "inline(subtrees)",
    )


def _extract_outlines(htmls: pa.Array) -> pa.Array:
    subtrees_type = pa.list_(pa.struct({"digest": pa.int64(), "chars": pa.int64()}))
    outline_type = pa.struct(
        {
            "title": pa.int64(),
            "wording": pa.int64(),
            "all_chars": pa.int64(),
            "subtrees": subtrees_type,
        }
    )
    return pa.array([Page(html).outline() for html in htmls.to_pylist()], outline_type)


def _extract_text_batch(*columns: pa.Array) -> pa.Array:
    rows = zip(*(column.to_pylist() for column in columns), strict=True)
    texts = [
        Page(html).main_text(set(common or ()), set(fixed or ()))
        for html, common, fixed in rows
    ]
    return pa.array(
        texts, pa.struct({"text": pa.string(), "template_blocks": pa.int64()})
    )
