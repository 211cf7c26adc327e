"""Entry point for `python -m weirlake` and spark-submit."""

from weirlake.cli import main

main()
