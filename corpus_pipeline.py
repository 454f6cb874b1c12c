"""Pipeline that turns raw documents into the token ids of a deduplicated, weighted training mix.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the
last return rows of `docs` unchanged, including any extra columns. Every stage accepts empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from quotewright.functions.columns import project
from quotewright.llm.bpe import Vocabulary, encode_and_decode
from quotewright.llm.exact_dedup import drop_exact_duplicates
from quotewright.llm.groups import materialize
from quotewright.llm.jaccard import drop_near_duplicates
from quotewright.llm.language import drop_unidentified, fit_language_model
from quotewright.llm.mixing import plan_mix
from quotewright.llm.queries import HELD_OUT, alternating_weights, read_corpus


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or whose top language is less likely than all others combined."""
    return drop_unidentified(docs, fit_language_model(docs.filter(f"NOT {HELD_OUT}")))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping one row per group: the longest text, then the lowest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents by five-word shingle similarity and keep the first of each. Blank texts are kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents up to three times to meet each source's share of words. Blank texts are dropped."""
    return plan_mix(docs, alternating_weights(docs)).whole_documents()


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row as token ids and add a SHA-256 of the decoded bytes. A null text yields no ids."""
    encoded_df = encode_and_decode(docs, Vocabulary.load())
    return project(
        encoded_df,
        "doc_id",
        "ids",
        n_tokens="bigint(size(ids))",
        decoded_sha256="sha2(decoded, 256)",
    )


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a data folder's `documents`, materializing intermediate results in the shared folder."""
    docs = read_corpus(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
