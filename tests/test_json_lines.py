"""Parsing JSON-lines reviews: bad lines keep readable fields, flags and
reasons are right, strict parsing fails."""

import pytest

from palate.plans.tables import quarantine_lines
from palate.sources.json_lines import fail_on_corrupt, parse_review_lines

# Made-up feed lines, some deliberately broken.
LINES = [
    ('{"cuisine":"A","evaluation":"Positive","points":3,"x":1}', False, False),
    ("", None, None),
    ("   \t", None, None),
    ('{"cuisine":"A","evaluation":"Positive"}', False, False),
    ('{"cuisine":null,"evaluation":"Negative","points":2}', False, False),
    ("{bad", True, True),
    ('{"cuisine":"A","evaluation":"Positive","points":2.5}', True, False),
    ('{"cuisine":"A","points":"7"}', True, False),
    ("{'cuisine':'A'}", True, True),
    ('{"cuisine":"A",}', True, True),
    ("null", True, True),
    ('[{"cuisine":"B"}]', True, True),
    ('"just a string"', True, True),
    ('{"cuisine":5,"points":1}', True, False),
    ('{"reviewed_at":"2026-03-02T11:58:40.828Z","comment":"caf\\u00e9 \\ud83d\\udc4d"}', False, False),
    ('{"reviewed_at":"yesterday"}', True, False),
    ('{"Cuisine":"X"}', False, False),
    ('{"cuisine":"A","points":1} trailing', True, True),
    ('{"cuisine":"A","points":1},', True, True),
    ('{"cuisine":"A","points":1}{"cuisine":"B"}', True, True),
    ('{"cuisine":"A","points":1},{"cuisine":"B"}', True, True),
    ('{"cuisine":"A","points":1}] x', True, True),
    (' {"cuisine":"A","points":1,"points":2} ', False, False),
    ('{"cuisine":"A","reviewed_at":1700000000}', True, False),
    ('{"cuisine":"A","reviewed_at":"12:30"}', True, False),
    ('{"cuisine":"A","reviewed_at":"2026-03-02T11:58:40+01:00"}', False, False),
    ('{"cuisine":"A","reviewed_at":null}', False, False),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([(i, l) for i, (l, _, _) in enumerate(LINES)], "line_no BIGINT, line STRING")


def test_flags_and_fields(lines):
    got = {r.line_no: r for r in parse_review_lines(lines, keep=("line_no",)).collect()}
    assert set(got) == {i for i, (_, c, _) in enumerate(LINES) if c is not None}
    for i, (_, corrupt, malformed) in enumerate(LINES):
        if corrupt is None:
            continue
        assert got[i].corrupt == corrupt, LINES[i][0]
        assert got[i].malformed == malformed, LINES[i][0]
    assert got[6].cuisine == "A" and got[6].points is None  # readable fields of a bad line stay
    assert got[7].cuisine == "A" and got[7].points is None
    assert got[13].cuisine is None and got[13].points == 1  # a number is not a cuisine name
    assert got[14].comment == "café \U0001f44d"
    assert str(got[14].reviewed_at) == "2026-03-02 11:58:40.828000"
    assert [got[i].reviewed_at is None for i in (23, 24, 25, 26)] == [True, True, False, True]
    assert got[16].cuisine is None  # keys are case-sensitive
    assert all(getattr(got[i], f) is None for i in (5, 8, 10, 11, *range(17, 22)) for f in ("cuisine", "evaluation", "points"))


def test_quarantine_splits_every_line_once(spark, lines, scratch):
    good_dir, bad_dir = quarantine_lines(lines, f"{scratch}/split", keep=("line_no",))
    good = spark.read.parquet(good_dir)
    bad = {r.line_no: r.reason for r in spark.read.parquet(bad_dir).collect()}
    assert {r.cuisine for r in good.collect()} == {"A", None}
    assert set(good.columns) >= {"review_id", "cuisine", "evaluation", "points", "reviewed_at", "comment"}
    non_blank = {i for i, (_, c, _) in enumerate(LINES) if c is not None}
    assert {r.line_no for r in good.collect()} | set(bad) == non_blank
    assert not ({r.line_no for r in good.collect()} & set(bad))
    assert bad[5] == "malformed" and bad[10] == "malformed" and bad[7] == "wrong_type"


def test_strict_parse_fails(lines):
    parsed = parse_review_lines(lines, keep=("line_no",))
    with pytest.raises(Exception, match="corrupt review line"):
        fail_on_corrupt(parsed).collect()
    clean = parsed.where("not corrupt")
    assert fail_on_corrupt(clean).count() == clean.count()


def test_schema_inference_and_inferred_ranking(spark, scratch):
    import os

    from palate.plans.ranking import infer_json_fields, ranking_inferred_job

    folder = os.path.join(scratch, "feed")
    os.makedirs(folder)
    # made-up review lines: one fractional and one quoted points value, a
    # non-object line and a blank one
    lines = [
        '{"cuisine":"A","evaluation":"Positive","points":4,"ok":true}',
        '{"cuisine":"A","evaluation":"Positive","points":2.5,"ok":false}',
        '{"cuisine":"B","evaluation":"Negative","points":1,"note":null}',
        '{"cuisine":"B","evaluation":"Positive","rating":"7"}',
        "null",
        "",
    ]
    with open(os.path.join(folder, "part-0.json"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    got = {r.field: r.type for r in infer_json_fields(spark, folder).collect()}
    assert got == {
        "_corrupt_record": "STRING",
        "cuisine": "STRING",
        "evaluation": "STRING",
        "points": "DOUBLE",
        "ok": "BOOLEAN",
        "note": "STRING",
        "rating": "STRING",
    }
    ranked = ranking_inferred_job(spark, folder, os.path.join(scratch, "out"), 10.0)
    rows = {r.cuisine: (r.total_reviews, r.score) for r in ranked.collect()}
    # mean is 5 reviews / 3 groups (A, B and the null group of the non-object line)
    assert rows == {"A": (2, 6.5), "B": (2, -1.0)}
