"""The command line runs the batch and streaming rankings on JSON folders."""

import os

from palate.__main__ import main
from tests.files import write_text_files

# made-up review lines
FILES = [
    ['{"cuisine":"Thai","evaluation":"Positive","points":8}', '{"cuisine":"Thai","evaluation":"Positive","points":6}',
     '{"cuisine":"Pizza","evaluation":"Positive","points":9}'],
    ['{"cuisine":"Thai","evaluation":"Negative","points":2}', '{"cuisine":"Pizza","evaluation":"Negative","points":4}',
     '{"cuisine":"Cafe","evaluation":"Positive","points":5}', '{"cuisine":"Cafe","evaluation":"Positive","points":4}'],
]


def _lines(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name)) as fh:
                out += fh.read().splitlines()
    return out


def test_batch_and_per_batch(spark, scratch):
    land = write_text_files(os.path.join(scratch, "in"), FILES)
    main(["batch", land, os.path.join(scratch, "batch")], spark=spark)
    # 7 reviews over 3 cuisines: only Thai reaches the mean of 7 / 3
    assert _lines(os.path.join(scratch, "batch")) == ["('Thai', (3, 1, 12, 4.0))"]
    main(["per-batch", land, os.path.join(scratch, "per"), os.path.join(scratch, "ck")], spark=spark)
    assert _lines(os.path.join(scratch, "per", "batch_no=0")) == ["('Thai', (2, 0, 14, 7.0))"]
    main(["windowed", land, os.path.join(scratch, "win"), os.path.join(scratch, "ck2"), "--window", "2", "--slide", "2"], spark=spark)
    assert _lines(os.path.join(scratch, "win", "window_end=1")) == ["('Thai', (3, 1, 12, 4.0))"]
