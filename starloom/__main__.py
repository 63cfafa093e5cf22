"""CLI entry point for `python -m starloom` and `spark-submit starloom/__main__.py`."""

from starloom.cli import main

main()
