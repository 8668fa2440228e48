"""Command-line entry point for the corpus jobs: `python -m hubtally.llm <job> <source> [options]`."""

import sys

from hubtally.cli import main
from hubtally.llm.bpe import document_token_digests
from hubtally.llm.classifier import document_quality_scores
from hubtally.llm.languages import corpus_languages
from hubtally.llm.licences import document_licences
from hubtally.llm.neighbours import embedding_neighbours
from hubtally.llm.packing import packed_document_pieces
from hubtally.llm.quality import document_quality_verdicts
from hubtally.llm.simhash import near_duplicate_groups
from hubtally.llm.substrings import documents_without_repeats

JOBS = {
    job.__name__: job
    for job in (
        corpus_languages,
        document_quality_verdicts,
        document_quality_scores,
        document_licences,
        near_duplicate_groups,
        documents_without_repeats,
        document_token_digests,
        packed_document_pieces,
        embedding_neighbours,
    )
}

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
