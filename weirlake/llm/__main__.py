"""Running one corpus operator on a data folder: `python -m weirlake.llm JOB DATA_DIR OUTPUT`."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from weirlake.llm import (
    bpe,
    decontamination,
    embeddings,
    language,
    pii,
    secrets,
    simhash,
    token_files,
    toxicity,
    urls,
)
from weirlake.session import build_session

JOBS = {
    "leaks": decontamination.benchmark_leaks,
    "near-copies": simhash.document_fingerprint_groups,
    "near-vectors": embeddings.embedding_near_duplicates,
    "bpe": bpe.document_round_trips,
    "urls": urls.page_verdicts,
    "languages": language.document_languages,
    "secrets": secrets.document_secrets,
    "token-files": token_files.stored_document_tokens,
    "pseudonyms": pii.pseudonymized_documents,
    "toxicity": toxicity.document_toxicity,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="weirlake.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument(
            "data_dir", help="a folder with the job's tables, each as <name>.parquet"
        )
        job_parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](
        SparkSession.getActiveSession() or build_session(), args.data_dir
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
