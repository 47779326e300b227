"""Entry point for `python -m rinkline`."""

from rinkline.cli import main

main()
