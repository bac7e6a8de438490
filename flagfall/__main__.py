"""CLI entry point. Run `python -m flagfall`, or pass this file to spark-submit."""

from flagfall.cli import main

raise SystemExit(main())
