"""CLI entry point. Run with `python -m shiplag`, or pass this file to spark-submit."""

from shiplag.cli import main

raise SystemExit(main())
