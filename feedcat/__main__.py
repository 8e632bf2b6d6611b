"""Command line: ``python -m feedcat INPUT OUTPUT_ROOT``.

Builds the catalogue from a supplier feed (a Parquet feed table or a folder
of JSON Lines files) and writes the four stage folders under OUTPUT_ROOT.
"""

from __future__ import annotations

import sys

from feedcat.plans.job import run
from feedcat.session import build_session


def main(argv: list[str]) -> int:
    if len(argv) != 2:
        print("usage: python -m feedcat INPUT OUTPUT_ROOT", file=sys.stderr)
        return 2
    spark = build_session()
    for stage, folder in run(spark, *argv).items():
        print(f"{stage}\t{folder}")
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
