"""Jobs that each run one corpus operator on a full table in a data directory."""

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession

from quotewright.functions.columns import evaluate_once, comma_separated, project
from quotewright.llm.bpe import Vocabulary, encode_and_decode
from quotewright.llm.exact_dedup import find_exact_duplicates
from quotewright.llm.groups import materialize
from quotewright.llm.jaccard import jaccard_join
from quotewright.llm.language import fit_language_model, identify_languages
from quotewright.llm.mixing import list_sources, plan_mix
from quotewright.llm.neighbours import build_index, search
from quotewright.llm.passages import remove_repeated_passages
from quotewright.llm.secret_scan import BASE_RULES, DEFAULT_RULES, find_secrets
from quotewright.llm.site_templates import extract_main_text
from quotewright.llm.token_counts import apply_edits, build_trees

# Hold out a quarter of the documents from training so they can be used to measure accuracy.
HELD_OUT = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours, by Euclidean distance, of each embedding whose id is divisible by 100."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return search(build_index(embeddings), embeddings.filter("vec_id % 100 = 0"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag the documents held out from training."""
    docs = read_corpus(spark, data_dir)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(f"NOT {HELD_OUT}"))
    )
    return project(
        predictions,
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "lang_pred",
        "score",
        "bits_per_byte",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as kind:start:end, with counts and a digest of the base-rule matches.

    Base-rule spans cover the whole match, so an assignment's span starts at its keyword.
    """
    kinds = [rule.kind for rule in BASE_RULES]
    rules = [rule._replace(whole_match=rule in BASE_RULES) for rule in DEFAULT_RULES]

    def format_spans(secrets: str) -> str:
        return f"array_join(transform({secrets}, secret -> concat_ws(':', secret.kind, secret.start, secret.end)), ',')"

    base_secrets_expr = f"filter(secrets, secret -> secret.kind IN ({comma_separated(map(repr, kinds))}))"
    return project(
        find_secrets(read_corpus(spark, data_dir), rules),
        "doc_id",
        **{
            f"n_{kind}": f"bigint(size(filter(secrets, secret -> secret.kind = '{kind}')))"
            for kind in kinds
        },
        base_sha256=f"sha2({format_spans(base_secrets_expr)}, 256)",
        spans=format_spans("secrets"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard_join(read_corpus(spark, data_dir)).drop("row_key")


def redacted_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens before and after replacing its secrets with placeholders."""
    docs = read_corpus(spark, data_dir)
    vocabulary = Vocabulary.load(folder=tokenizer_dir)
    secret_to_edit = "secret -> struct(secret.start, secret.end, concat('<', upper(secret.kind), '>') AS replacement)"
    redactions = evaluate_once(
        find_secrets(docs), edits=f"transform(secrets, {secret_to_edit})"
    ).filter("size(edits) > 0")
    counts = apply_edits(
        materialize(build_trees(docs, vocabulary)), redactions, vocabulary
    )
    return project(
        counts,
        "doc_id",
        "n_tokens_before AS n_tokens",
        "n_tokens AS n_tokens_redacted",
        "n_edits",
        "reencoded_chars",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates after whitespace normalisation and identify the document to keep in each group."""
    return find_exact_duplicates(read_corpus(spark, data_dir)).drop("recipe", "row_key")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return project(
        extracted,
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "template_blocks",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that already appear in an earlier document."""
    return remove_repeated_passages(read_corpus(spark, data_dir))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return project(
        encode_and_decode(
            read_corpus(spark, data_dir), Vocabulary.load(folder=tokenizer_dir)
        ),
        "doc_id",
        n_tokens="bigint(size(ids))",
        ids_sha256="sha2(array_join(CAST(ids AS array<string>), ' '), 256)",
        decoded_sha256="sha2(decoded, 256)",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words used from each document in a data mix weighted by `alternating_weights`."""
    docs = read_corpus(spark, data_dir)
    return plan_mix(docs, alternating_weights(docs)).usage()


def alternating_weights(docs: DataFrame) -> dict[str | None, int]:
    """Assign weights to the sources in order, cycling through 1, 2 and 3."""
    return dict(zip(list_sources(docs), cycle((1, 2, 3))))


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the `documents`, `pages` or `embeddings` table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")
