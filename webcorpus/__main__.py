"""Entry point for `python -m webcorpus` and for spark-submit."""

from webcorpus.cli import main

if __name__ == "__main__":
    main()
