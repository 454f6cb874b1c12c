"""Command-line entry point for the corpus jobs: python -m quotewright.llm --help."""

from quotewright.cli import main
from quotewright.llm import queries

JOBS = (
    queries.page_texts,
    queries.document_languages,
    queries.secret_report,
    queries.exact_copies,
    queries.similar_documents,
    queries.repeated_passages,
    queries.source_mix,
    queries.token_digests,
    queries.redacted_token_counts,
    queries.nearest_neighbours,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
