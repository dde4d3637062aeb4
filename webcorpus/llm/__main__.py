"""CLI entry point for the training data jobs: `python -m webcorpus.llm`."""

from collections.abc import Sequence

from webcorpus import cli
from webcorpus.jobs import discover_jobs
from webcorpus.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    """List, describe or run the jobs in `queries`."""
    cli.main(argv, discover_jobs(queries))


if __name__ == "__main__":
    main()
