"""Write small review files with chosen modification times, as they would
land in a watched folder."""

import datetime as dt
import glob
import os
import shutil

from palate.functions.schema import REVIEWS_TABLE_SCHEMA

START = dt.datetime(2026, 3, 2, 12, 0, 0)


def _stamp(path, when):
    t = (when - dt.datetime(1970, 1, 1)).total_seconds()
    os.utime(path, (t, t))


def write_review_files(spark, folder, batches, seconds_apart=10, first_second=5):
    """One Parquet file per batch (a list of (cuisine, label, points) rows;
    an empty list gives an empty file), arriving ``seconds_apart`` apart."""
    os.makedirs(folder, exist_ok=True)
    tmp = folder + "-tmp"
    for b, rows in enumerate(batches):
        when = START + dt.timedelta(seconds=first_second + b * seconds_apart)
        data = [(b * 100 + i, b, when, c, e, p, 1, None, None) for i, (c, e, p) in enumerate(rows)]
        out = f"{tmp}/{b}"
        spark.createDataFrame(data, REVIEWS_TABLE_SCHEMA).coalesce(1).write.parquet(out)
        part = [p for p in glob.glob(f"{out}/part-*") if not p.endswith(".crc")][0]
        target = f"{folder}/reviews-{b:05d}.parquet"
        shutil.move(part, target)
        _stamp(target, when)
    return folder


def write_text_files(folder, files, seconds_apart=10):
    """One text file per entry (a list of lines), named ``f-<n>.json``."""
    os.makedirs(folder, exist_ok=True)
    for n, lines in enumerate(files):
        target = f"{folder}/f-{n:03d}.json"
        with open(target, "w", encoding="utf-8") as fh:
            fh.write("".join(line + "\n" for line in lines))
        _stamp(target, START + dt.timedelta(seconds=5 + n * seconds_apart))
    return folder


def add_file(src_folder, name, dest_folder):
    shutil.copy2(os.path.join(src_folder, name), os.path.join(dest_folder, name))
