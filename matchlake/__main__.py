"""CLI entry point for ``python -m matchlake``."""

from matchlake.cli import main

main()
