"""Entry point for ``python -m strongroom``."""

from strongroom.cli import main

main()
