"""``python -m mergelens.llm``: run one corpus operator on a directory of tables and write the result."""

from __future__ import annotations

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from pyspark.sql import SparkSession

from mergelens.llm import queries
from mergelens.session import build_session

JOBS = {
    "language": queries.language_id,
    "secrets": queries.secret_spans,
    "toxicity": queries.toxicity_scores,
    "embedding-duplicates": queries.embedding_duplicates,
    "pseudonyms": queries.pseudonymised_texts,
    "text-duplicates": queries.simhash_duplicates,
    "tokens": queries.token_digests,
    "quality": queries.quality_scores,
    "perplexity": queries.backoff_scores,
    "contamination": queries.benchmark_contamination,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, reusing the active session if there is one. The pseudonyms job requires a user-supplied key."""
    parser = ArgumentParser(
        prog="python -m mergelens.llm",
        epilog="\n".join(f"{name:22}{job.__doc__}" for name, job in JOBS.items()),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of those listed below"
    )
    parser.add_argument(
        "--tables", metavar="PATH", required=True, help="the folder of the input tables"
    )
    parser.add_argument(
        "--output",
        metavar="PATH",
        required=True,
        help="a new folder for the result, as Parquet",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if args.job == "pseudonyms" and not spark.conf.get(queries.KEY_SETTING, None):
        parser.error(
            f"Set {queries.KEY_SETTING}; anyone can undo pseudonyms made with the demonstration key."
        )
    JOBS[args.job](spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
