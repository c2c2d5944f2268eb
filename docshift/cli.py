"""Run one job from the command line and write its result as Parquet.

    spark-submit docshift/cli.py <job> <tables folder> <output folder>

``<job>`` is the name of a function in ``docshift.jobs`` (for example ``migrate_collections``
or ``country_sales``). The output folder receives a new committed version of the result.
"""

from __future__ import annotations

import argparse
import sys
from pathlib import Path

if __package__ in (None, ""):
    sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from docshift import jobs
from docshift.session import build_session
from docshift.sources.collections import write_collection


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == jobs.__name__)


def main(argv: list[str] | None = None) -> str:
    parser = argparse.ArgumentParser(description="Run a docshift job over a folder of sales tables.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables", help="folder holding <table>.parquet for the seven tables")
    parser.add_argument("output", help="folder that receives the result as a committed version")
    args = parser.parse_args(argv)
    spark = build_session(f"docshift-{args.job}")
    result = getattr(jobs, args.job)(spark, args.tables)
    if isinstance(result, tuple):
        result = result[0]
    return write_collection(result, args.output)


if __name__ == "__main__":
    print(main())
