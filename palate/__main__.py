"""Command line: rank cuisines over a folder, once or as a stream.

    python -m palate batch      <dataset> <result> [--ratio R] [--format json|parquet]
    python -m palate per-batch  <watched> <result> <checkpoint> [--ratio R] [--format ...] [--every 3]
    python -m palate windowed   <watched> <result> <checkpoint> [--window 4 --slide 4 --retain 17] ...
    python -m palate time-window <watched> <result> <checkpoint> [--length 40 --slide 40] ...

``json`` folders hold JSON-lines reviews (the default); ``parquet`` folders hold
the typed review table.  Streams take one new file per micro-batch.  Without
``--every`` a stream processes the files present and stops; with it, it starts
a micro-batch every that many seconds until interrupted.  A JSON line that is not a
well-typed review stops a stream, and its micro-batch writes nothing; with ``--lenient``
it counts as a review with the fields that can be read.  The checkpoint folder
also holds the job's state; reuse it to resume, take a new one to start fresh.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from palate.operators.scope import DEFAULT_MAX_NEGATIVE_RATIO
from palate.plans.ranking import ranking_batch_job, ranking_json_job
from palate.streaming import jobs
from palate.streaming.sources import review_file_stream, text_file_stream


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m palate", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="mode", required=True)

    def common(s, stream):
        s.add_argument("source", help="dataset folder, or the watched folder of a stream")
        s.add_argument("result", help="result folder (replaced per scope)")
        if stream:
            s.add_argument("checkpoint", help="checkpoint and state folder")
            s.add_argument("--every", type=float, default=None, help="seconds between micro-batches")
            s.add_argument("--lenient", action="store_true", help="count unreadable lines as reviews without values")
        s.add_argument("--ratio", type=float, default=DEFAULT_MAX_NEGATIVE_RATIO, help="maximum Negative share")
        s.add_argument("--format", choices=("json", "parquet"), default="json")

    common(sub.add_parser("batch", help="rank the whole dataset and write text"), False)
    common(sub.add_parser("per-batch", help="rank every micro-batch"), True)
    w = sub.add_parser("windowed", help="rank windows of micro-batches")
    common(w, True)
    w.add_argument("--window", type=int, default=4)
    w.add_argument("--slide", type=int, default=4)
    w.add_argument("--retain", type=int, default=17)
    t = sub.add_parser("time-window", help="rank windows of file arrival time")
    common(t, True)
    t.add_argument("--length", type=int, default=40)
    t.add_argument("--slide", type=int, default=None)
    t.add_argument("--input-ended", action="store_true", help="no more files will come: also write the open windows")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"palate-{args.mode}").getOrCreate()
    if args.mode == "batch":
        job = ranking_json_job if args.format == "json" else ranking_batch_job
        job(spark, args.source, args.result, args.ratio)
        return
    if args.format == "json":
        stream, prepare = text_file_stream(spark, args.source), jobs.reviews_from_lines if args.lenient else jobs.strict_reviews_from_lines
    else:
        stream, prepare = review_file_stream(spark, args.source), jobs.reviews_as_is
    state = f"{args.checkpoint.rstrip('/')}/state"
    stream_checkpoint = f"{args.checkpoint.rstrip('/')}/progress"
    if args.mode == "per-batch":
        handler = jobs.PerBatch(args.result, jobs.ranking(args.ratio), prepare, text=True)
    elif args.mode == "windowed":
        handler = jobs.BatchWindows(
            spark, state, args.result, args.window, args.slide, jobs.ranking(args.ratio), prepare,
            retain_batches=args.retain, text=True,
        )
    else:
        handler = jobs.TimeWindows(spark, state, args.result, jobs.ranking(args.ratio), args.length, args.slide, prepare)
    if args.every is None:
        jobs.run_available(stream, handler, stream_checkpoint, input_ended=getattr(args, "input_ended", False))
    else:
        query = jobs.start_every(stream, handler, stream_checkpoint, f"{args.every} seconds")
        query.awaitTermination()


if __name__ == "__main__":
    main()
