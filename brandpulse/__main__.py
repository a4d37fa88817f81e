"""Run one job from the command line.

    python -m brandpulse <job> <tables folder> [--out <folder>] [--format parquet] [--show N]

``<job>`` is any job function of ``brandpulse.plans`` (for example
``product_sentiment_report`` or ``collect_forum_mentions``). Without ``--out``
the first rows are printed; with it the whole result is written there.
"""

from __future__ import annotations

import argparse
import sys

from brandpulse.plans import forum, products, streams, topics, training, tweets, watch
from brandpulse.session import build_session

MODULES = (topics, forum, training, tweets, streams, watch, products)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="brandpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    spark = build_session(f"brandpulse-{args.job}", master=args.master)
    result = find_job(args.job)(spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main(sys.argv[1:])
