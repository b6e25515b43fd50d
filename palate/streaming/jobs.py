"""``foreachBatch`` handlers and runners of the streaming jobs.

A handler is called with one micro-batch and its batch id.  Batch ids are
Spark's: they start at 0, continue across restarts from the same checkpoint,
and with one file per trigger batch ``b`` is the ``b``-th file to arrive.
Handlers differ in their scope:

* :class:`PerBatch` -- every micro-batch is its own scope;
* :class:`BatchWindows` -- windows of ``W`` batches ending every ``S``
  batches, from per-batch counters kept in a :class:`BatchRing`;
* :class:`Cumulative` -- everything received so far, from running totals;
* :class:`TimeWindows` -- windows of file arrival time, closed once a later
  file arrives or the input ends;
* :class:`BacklogWindows`, :class:`BacklogTimeWindows` -- rankings of the same windows for
  streams that take many waiting files at a time, each still with its own number.

Each handler turns the micro-batch into reviews (``prepare``), aggregates it
into per-cuisine counters, and for every scope that completes calls
``finish(counters, profile) -> DataFrame`` and replaces that scope's folder;
``profile`` is the scope's number of cuisines and mean reviews per cuisine,
computed once by the handler.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from palate.functions.labels import NEGATIVE, POSITIVE
from palate.functions.schema import RANKED_FIELDS
from palate.operators.scope import DEFAULT_MAX_NEGATIVE_RATIO, rank_cuisines, scope_profile, scope_summary
from palate.operators.stats import STAT_COLUMNS, counters, merge_stats
from palate.operators.windows import assign_batch_windows, assign_time_windows
from palate.sources.json_lines import parse_review_lines
from palate.sources.sinks import write_ranking_text
from palate.streaming.state import BatchRing

Prepare = Callable[[DataFrame, int], DataFrame]
Profile = tuple[int, "float | None"]
Finish = Callable[[DataFrame, Profile], DataFrame]

PARTIALS_SCHEMA = (
    "cuisine STRING, total_reviews BIGINT, negative_reviews BIGINT, score BIGINT, batch_no BIGINT"
)
BAD_COLUMN = "_bad"
RANKED_COLUMNS = ("cuisine", *STAT_COLUMNS, "avg_points", "rank")


# --- turning a micro-batch into reviews -------------------------------------------


def reviews_as_is(batch: DataFrame, batch_id: int) -> DataFrame:
    """Micro-batches of typed review files need no preparation."""
    return batch


def _kept(lines: DataFrame) -> tuple[str, ...]:
    """Columns that say when, and in a table of many batches with which batch, a line came."""
    return ("file_time", "batch_no") if "batch_no" in lines.columns else ("file_time",)


def reviews_from_lines(batch: DataFrame, batch_id: int) -> DataFrame:
    """Parse JSON-lines text: blank lines skipped, unreadable fields null,
    non-object lines all-null reviews."""
    keep = _kept(batch)
    return parse_review_lines(batch, fields=RANKED_FIELDS, keep=keep).select(*keep, "cuisine", "evaluation", "points")


def strict_reviews_from_lines(batch: DataFrame, batch_id: int) -> DataFrame:
    """Parse JSON-lines text strictly: rows carry ``_bad`` for a line the
    ranking cannot read -- not an object, a non-string cuisine or label, or
    points that are not an integer, or absent on a Positive or Negative review."""
    keep = _kept(batch)
    parsed = parse_review_lines(batch, fields=RANKED_FIELDS, keep=keep)
    labelled = F.col("evaluation").isin(POSITIVE, NEGATIVE)
    bad = (
        F.col("malformed")
        | F.col("cuisine__bad")
        | F.col("evaluation__bad")
        | F.col("points__bad")
        | (F.col("points").isNull() & F.coalesce(labelled, F.lit(False)))
    )
    return parsed.select(*keep, "cuisine", "evaluation", "points", bad.alias(BAD_COLUMN))


# --- finishing a scope ------------------------------------------------------------


def ranking(max_negative_ratio: float = DEFAULT_MAX_NEGATIVE_RATIO) -> Finish:
    """The cuisine ranking of the scope."""

    def finish(stats: DataFrame, profile: Profile) -> DataFrame:
        groups, mean = profile
        return rank_cuisines(stats, max_negative_ratio, groups=groups, mean=mean)

    return finish


def totals(stats: DataFrame, profile: Profile | None = None) -> DataFrame:
    """The scope's per-cuisine counters, unfiltered."""
    return stats.select("cuisine", *STAT_COLUMNS)


def summary(stats: DataFrame, profile: Profile | None = None) -> DataFrame:
    """Rows, cuisines and mean reviews per cuisine of the scope."""
    return scope_summary(stats)


def kept_count(max_negative_ratio: float = DEFAULT_MAX_NEGATIVE_RATIO) -> Finish:
    """How many cuisines of the scope the ranking keeps (possibly 0)."""

    def finish(stats: DataFrame, profile: Profile) -> DataFrame:
        groups, mean = profile
        ranked = rank_cuisines(stats, max_negative_ratio, groups=groups, mean=mean)
        return ranked.agg(F.count(F.lit(1)).alias("kept"))

    return finish


def review_count(stats: DataFrame, profile: Profile | None = None) -> DataFrame:
    """The number of reviews in the scope (0 for an empty one)."""
    return stats.agg(F.coalesce(F.sum("total_reviews"), F.lit(0)).cast("bigint").alias("reviews"))


def _write(out: DataFrame, path: str, text: bool) -> None:
    if text:
        write_ranking_text(out, path)
    else:
        out.write.mode("overwrite").parquet(path)


# Counters that one part of a scope holds before another part is worth its task.
PART_ROWS = 100_000


def _few_parts(stats: DataFrame, groups: int | None = None) -> DataFrame:
    """Counters in one part per core at most.  A micro-batch leaves few rows in each shuffle
    partition, and streams do not merge small ones by themselves.

    ``groups`` is how many counters the scope before this one had, if known.  Few counters
    go to one part, so that the steps after it need no shuffle."""
    parts = stats.sparkSession.sparkContext.defaultParallelism
    return stats.coalesce(parts if groups is None else min(parts, 1 + groups // PART_ROWS))


def _counters(
    reviews: DataFrame, scope: tuple[str, ...] = (), *more: Column, groups: int | None = None
) -> DataFrame:
    """Per-cuisine counters and ``more`` aggregates, plus the count of unreadable lines when
    the reviews carry a ``_bad`` flag (one aggregation, one scan).  ``groups``: see
    :func:`_few_parts`."""
    aggs = [*counters(), *more]
    if BAD_COLUMN in reviews.columns:
        aggs.append(F.count_if(F.col(BAD_COLUMN)).alias(BAD_COLUMN))
    return _few_parts(reviews.groupBy(*scope, "cuisine").agg(*aggs), groups)


def _reject_bad(stats: DataFrame, batch_id: int) -> DataFrame:
    """Fail the micro-batch if strict parsing flagged any line; else drop the flag."""
    if BAD_COLUMN not in stats.columns:
        return stats
    bad = stats.agg(F.coalesce(F.sum(BAD_COLUMN), F.lit(0))).first()[0]
    if bad:
        raise ValueError(f"micro-batch {batch_id} holds {bad} line(s) that are not well-typed review objects")
    return stats.drop(BAD_COLUMN)


# --- handlers -----------------------------------------------------------------------


class PerBatch:
    """Finish every non-empty micro-batch on its own and replace
    ``<result_dir>/batch_no=<id>``; batches without reviews write nothing
    unless ``write_empty``.  With ``text`` the finished frame must be a
    ranking (it is written as text lines in rank order)."""

    def __init__(
        self,
        result_dir: str,
        finish: Finish,
        prepare: Prepare = reviews_as_is,
        text: bool = False,
        write_empty: bool = False,
    ):
        self.result_dir = result_dir.rstrip("/")
        self.finish = finish
        self.prepare = prepare
        self.text = text
        self.write_empty = write_empty
        self._groups: int | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        cached = _counters(self.prepare(batch, batch_id), groups=self._groups).persist()
        try:
            stats = _reject_bad(cached, batch_id)
            profile = scope_profile(stats)
            self._groups = profile[0]
            if profile[0] == 0 and not self.write_empty:
                return
            _write(self.finish(stats, profile), f"{self.result_dir}/batch_no={batch_id}", self.text)
        finally:
            cached.unpersist()


class BatchWindows:
    """Windows of ``window_batches`` micro-batches ending at every batch ``e``
    with ``(e + 1) % slide_batches == 0``.

    Each batch replaces its counters in a ring of ``max(W, retain_batches)``
    slots; a batch that ends a window merges the window's counters and
    replaces ``<result_dir>/window_end=<e>``.  An empty batch still closes its
    window; a window without reviews writes nothing unless ``write_empty``.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        result_dir: str,
        window_batches: int,
        slide_batches: int,
        finish: Finish,
        prepare: Prepare = reviews_as_is,
        retain_batches: int = 17,
        text: bool = False,
        write_empty: bool = False,
    ):
        if window_batches < 1 or slide_batches < 1:
            raise ValueError("window and slide must be at least one batch")
        self.ring = BatchRing(spark, f"{state_dir.rstrip('/')}/partials", max(window_batches, retain_batches), PARTIALS_SCHEMA, kept_count=True)
        if self.ring.slots < window_batches:
            raise ValueError(f"the stored state keeps {self.ring.slots} batches, fewer than a window of {window_batches}")
        self.result_dir = result_dir.rstrip("/")
        self.window_batches = window_batches
        self.slide_batches = slide_batches
        self.finish = finish
        self.prepare = prepare
        self.text = text
        self.write_empty = write_empty
        self._groups: int | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        found = _counters(self.prepare(batch, batch_id), groups=self._groups)
        self.ring.write(_reject_bad(found, batch_id), batch_id)
        if (batch_id + 1) % self.slide_batches:
            return
        window = self.ring.read(batch_id - self.window_batches + 1, batch_id).drop("batch_no")
        merged = _few_parts(merge_stats(window), self._groups).persist()
        try:
            profile = scope_profile(merged)
            self._groups = profile[0]
            if profile[0] == 0 and not self.write_empty:
                return
            _write(self.finish(merged, profile), f"{self.result_dir}/window_end={batch_id}", self.text)
        finally:
            merged.unpersist()


class Cumulative:
    """Everything received so far: running per-cuisine totals are state
    (a two-slot ring, so batch ``b`` reads ``b - 1``'s totals and replaces its
    own), and each batch whose totals are not empty replaces
    ``<result_dir>/batch_no=<id>``."""

    def __init__(self, spark: SparkSession, state_dir: str, result_dir: str, finish: Finish, prepare: Prepare = reviews_as_is):
        self.ring = BatchRing(spark, f"{state_dir.rstrip('/')}/totals", 2, PARTIALS_SCHEMA)
        self.result_dir = result_dir.rstrip("/")
        self.finish = finish
        self.prepare = prepare

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        current = _reject_bad(_counters(self.prepare(batch, batch_id)), batch_id)
        if batch_id > 0:
            previous = self.ring.read(batch_id - 1, batch_id - 1).drop("batch_no")
            current = _few_parts(merge_stats(previous.unionByName(current)))
        self.ring.write(current, batch_id)
        running = self.ring.read(batch_id, batch_id).drop("batch_no").persist()
        try:
            profile = scope_profile(running)
            if profile[0] == 0:
                return
            _write(self.finish(running, profile), f"{self.result_dir}/batch_no={batch_id}", False)
        finally:
            running.unpersist()


class TimeWindows:
    """Windows of arrival time (the file modification time ``file_time``):
    ``[start, start + length)`` for starts at multiples of ``slide`` (default
    ``length``) since the epoch.

    State is the running per-cuisine totals of the open windows, in a two-slot
    ring: batch ``b`` reads ``b - 1``'s totals, adds its own counters, drops
    windows that closed earlier and replaces its slot, so state holds only
    open windows and a retried batch rewrites the same slot.  The clock is the
    latest arrival seen (epoch microseconds), kept per batch in another
    two-slot ring.  A window closes when the clock passes its end plus
    ``lateness_seconds``; :meth:`flush` closes the rest once the input has
    ended.  A file that comes so late that its window has closed counts at the
    clock instead, so that its reviews join a window still open.  A closed
    window with reviews replaces ``<result_dir>/window=<start epoch second>``.
    """

    CLOCK_SCHEMA = "clock BIGINT, batch_no BIGINT"
    STATE_SCHEMA = (
        "window_key BIGINT, cuisine STRING, total_reviews BIGINT, negative_reviews BIGINT, "
        "score BIGINT, batch_no BIGINT"
    )

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        result_dir: str,
        finish: Finish,
        length_seconds: int = 40,
        slide_seconds: int | None = None,
        prepare: Prepare = reviews_as_is,
        lateness_seconds: int = 0,
    ):
        self.spark = spark
        base = state_dir.rstrip("/")
        self.open_windows = BatchRing(spark, f"{base}/open_windows", 2, self.STATE_SCHEMA)
        self.clock = BatchRing(spark, f"{base}/clock", 2, self.CLOCK_SCHEMA)
        self.result_dir = result_dir.rstrip("/")
        self.finish = finish
        self.length = length_seconds
        self.slide = slide_seconds or length_seconds
        self.lateness = lateness_seconds
        self.prepare = prepare
        # The clock of the last batch this handler processed; the clock table
        # is the source of truth after a restart.
        self._last_batch: int | None = None
        self._last_clock: int | None = None
        self._groups: int | None = None

    def _window_counters(self, reviews: DataFrame) -> DataFrame:
        slide = f"{self.slide} seconds" if self.slide != self.length else None
        windowed = assign_time_windows(reviews, "file_time", f"{self.length} seconds", slide)
        keyed = windowed.withColumn("window_key", F.unix_seconds("window_start"))
        latest = F.max(F.unix_micros("file_time")).alias("latest")
        return _counters(keyed, ("window_key",), latest, groups=self._groups)

    def _closes_at(self) -> Column:
        """Microsecond clock at which a window closes."""
        return (F.col("window_key") + F.lit(self.length + self.lateness)) * F.lit(1_000_000)

    def _clock_at(self, batch_id: int) -> int | None:
        if batch_id < 0:
            return None
        row = self.clock.read(batch_id, batch_id).first()
        return row["clock"] if row else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        previous = self._last_clock if self._last_batch == batch_id - 1 else self._clock_at(batch_id - 1)
        reviews = self.prepare(batch, batch_id)
        if previous is not None:
            earliest = F.timestamp_micros(F.lit(previous - self.lateness * 1_000_000))
            reviews = reviews.withColumn("file_time", F.greatest("file_time", earliest))
        # Only the counters are kept in memory, with the latest arrival among their reviews.
        found = self._window_counters(reviews).persist()
        try:
            latest, self._groups = found.agg(F.max("latest"), F.count(F.lit(1))).first()
            self._add(_reject_bad(found, batch_id).drop("latest"), batch_id, previous)
        finally:
            found.unpersist()
        now = max((t for t in (previous, latest) if t is not None), default=None)
        clock = self.spark.sql("SELECT * FROM VALUES (CAST(:now AS BIGINT)) AS t(clock)", {"now": now})
        self.clock.write(clock, batch_id)
        self._last_batch, self._last_clock = batch_id, now
        if now is not None and self._a_close_between(previous, now):
            self._close(batch_id, after=previous, upto=now)

    def _add(self, counters: DataFrame, batch_id: int, previous: int | None) -> None:
        """Add a batch's counters to the totals of the open windows."""
        if batch_id > 0:
            carried = self.open_windows.read(batch_id - 1, batch_id - 1).drop("batch_no")
            if previous is not None:
                carried = carried.where(self._closes_at() > F.lit(previous))
            counters = _few_parts(merge_stats(carried.unionByName(counters), ("window_key",)), self._groups)
        self.open_windows.write(counters, batch_id)

    def _a_close_between(self, after: int | None, upto: int) -> bool:
        """Whether some window closes in ``(after, upto]`` (microseconds):
        closing times are ``k * slide + length + lateness``.  A row always
        lies before the end of its windows, so nothing closes on the first
        clock reading."""
        if after is None:
            return False
        slide, offset = self.slide * 1_000_000, (self.length + self.lateness) * 1_000_000
        return (upto - offset) // slide > (after - offset) // slide

    def flush(self) -> None:
        """Close every window still open; call once the input has ended."""
        try:
            clocks = self.spark.read.schema(self.CLOCK_SCHEMA).parquet(self.clock.path)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err):
                return  # the stream has processed no batch
            raise
        row = clocks.orderBy(F.desc("batch_no")).first()
        if row is not None:
            self._close(row["batch_no"], after=row["clock"], upto=None)

    def _closing(self, batch_id: int, after: int | None, upto: int | None) -> DataFrame:
        """Totals of the windows that close in ``(after, upto]``."""
        state = self.open_windows.read(batch_id, batch_id).drop("batch_no")
        closes = self._closes_at()
        if after is not None:
            state = state.where(closes > F.lit(after))
        if upto is not None:
            state = state.where(closes <= F.lit(upto))
        return state

    def _close(self, batch_id: int, after: int | None, upto: int | None) -> None:
        state = self._closing(batch_id, after, upto)
        keys = sorted(r["window_key"] for r in state.select("window_key").distinct().collect())
        for key in keys:
            window = state.where(F.col("window_key") == key).drop("window_key").persist()
            try:
                out = self.finish(window, scope_profile(window)).select(
                    F.timestamp_seconds(F.lit(key)).alias("window_start"),
                    F.timestamp_seconds(F.lit(key + self.length)).alias("window_end"),
                    "*",
                )
                out.write.mode("overwrite").parquet(f"{self.result_dir}/window={key}")
            finally:
                window.unpersist()


def _rank_each(stats: DataFrame, scope: str, max_negative_ratio: float) -> DataFrame:
    """The ranking of every scope of ``stats`` (persisted), all by the same jobs."""
    return rank_cuisines(stats, max_negative_ratio, (scope,), groups=stats.count())


def _replace_folders(out: DataFrame, result_dir: str, scope: str) -> None:
    """Replace ``<result_dir>/<scope>=<value>`` for every value in ``out``, and no other folder."""
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(scope).parquet(result_dir)


class BacklogWindows:
    """The rankings of :class:`BatchWindows` for a stream that takes many numbered batches at
    a time (see :meth:`palate.streaming.replay.Replay.announce_together`).

    The cost of a micro-batch hardly depends on its size, so a backlog of small files is
    worked off much faster in few of them.  Every batch keeps its number and its own
    counters; all windows that end among the batches are ranked together and each replaces
    ``<result_dir>/window_end=<e>``.  State is the counters of the last ``W - 1`` batches, in a
    two-slot ring, so that a repeated micro-batch finds what it began with.
    """

    STATE_SCHEMA = f"number BIGINT, {PARTIALS_SCHEMA}"

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        result_dir: str,
        window_batches: int,
        slide_batches: int,
        max_negative_ratio: float = DEFAULT_MAX_NEGATIVE_RATIO,
        prepare: Prepare = reviews_as_is,
    ):
        if window_batches < 1 or slide_batches < 1:
            raise ValueError("window and slide must be at least one batch")
        self.ring = BatchRing(spark, f"{state_dir.rstrip('/')}/last_batches", 2, self.STATE_SCHEMA)
        self.result_dir = result_dir.rstrip("/")
        self.window_batches = window_batches
        self.slide_batches = slide_batches
        self.max_negative_ratio = max_negative_ratio
        self.prepare = prepare

    def __call__(self, batches: DataFrame, batch_id: int, arrived: range) -> None:
        """``batches`` holds the rows of the batches ``arrived``, with their ``batch_no``."""
        found = _counters(self.prepare(batches, batch_id), ("batch_no",)).persist()
        counted = _reject_bad(found, batch_id).withColumnRenamed("batch_no", "number")
        if batch_id > 0:
            counted = self.ring.read(batch_id - 1, batch_id - 1).drop("batch_no").unionByName(counted)
        last = arrived[-1]
        ends = assign_batch_windows(counted, self.window_batches, self.slide_batches, "number", last)
        windows = merge_stats(ends.where(F.col("window_end") >= arrived[0]), ("window_end",)).persist()
        try:
            self.ring.write(counted.where(F.col("number") > last - self.window_batches + 1), batch_id)
            _replace_folders(_rank_each(windows, "window_end", self.max_negative_ratio), self.result_dir, "window_end")
        finally:
            windows.unpersist()
            found.unpersist()


class BacklogTimeWindows(TimeWindows):
    """The rankings of :class:`TimeWindows` for a stream that takes many files at a time, in
    order of arrival.  All windows that close in a micro-batch are ranked together."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        result_dir: str,
        max_negative_ratio: float = DEFAULT_MAX_NEGATIVE_RATIO,
        length_seconds: int = 40,
        slide_seconds: int | None = None,
        prepare: Prepare = reviews_as_is,
        lateness_seconds: int = 0,
    ):
        finish = ranking(max_negative_ratio)
        super().__init__(spark, state_dir, result_dir, finish, length_seconds, slide_seconds, prepare, lateness_seconds)
        self.max_negative_ratio = max_negative_ratio

    def __call__(self, batches: DataFrame, batch_id: int, arrived: range | None = None) -> None:
        super().__call__(batches, batch_id)

    def _a_close_between(self, after: int | None, upto: int) -> bool:
        """Among many files, the later ones may close windows of the first."""
        return after is None or super()._a_close_between(after, upto)

    def _close(self, batch_id: int, after: int | None, upto: int | None) -> None:
        closing = self._closing(batch_id, after, upto).persist()
        try:
            ranked = _rank_each(closing, "window_key", self.max_negative_ratio)
            out = ranked.select(
                F.timestamp_seconds("window_key").alias("window_start"),
                F.timestamp_seconds(F.col("window_key") + self.length).alias("window_end"),
                *RANKED_COLUMNS,
                F.col("window_key").alias("window"),
            )
            _replace_folders(out, self.result_dir, "window")
        finally:
            closing.unpersist()


class BatchLines:
    """Record the raw lines of every micro-batch of a text file stream.

    With ``numbered`` each batch replaces ``<result_dir>/batch_no=<id>`` with
    one row per line (``file_name``, ``line_no``, ``line``); otherwise with one
    row per file and its line count (``file_name``, ``lines``), and a batch of
    an empty file records ``(null, 0)`` so that it is still accounted for.
    """

    def __init__(self, result_dir: str, numbered: bool = True):
        self.result_dir = result_dir.rstrip("/")
        self.numbered = numbered

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        from palate.sources.lines import number_lines

        if self.numbered:
            tagged = batch.withColumn("_pos", F.monotonically_increasing_id())
            out = number_lines(tagged).select(F.col("_file_name").alias("file_name"), "line_no", "line")
        else:
            counts = batch.groupBy(F.col("_file_name").alias("file_name")).agg(F.count(F.lit(1)).alias("lines"))
            # The row of an empty batch comes from the left side.
            every = batch.sparkSession.range(1).join(counts, F.lit(True), "left")
            out = every.select("file_name", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))
        out.write.mode("overwrite").parquet(f"{self.result_dir}/batch_no={batch_id}")


def watermarked_window_counters(
    stream: DataFrame,
    length_seconds: int = 40,
    slide_seconds: int | None = None,
    delay: str = "0 seconds",
    prepare: Prepare | None = None,
) -> DataFrame:
    """Per-window, per-cuisine counters kept in Spark's state store.

    For streams that never end: the watermark on the arrival time bounds the
    state, and in append mode a window's counters are emitted once, all
    cuisines together, when a later file moves the watermark past its end.
    The last window is held until then.  ``prepare`` turns stream rows into
    reviews (for text feeds, :func:`reviews_from_lines` works row by row).
    """
    reviews = prepare(stream, -1) if prepare else stream
    slide = f"{slide_seconds} seconds" if slide_seconds and slide_seconds != length_seconds else None
    window = F.window("file_time", f"{length_seconds} seconds", slide)
    found = (
        reviews.withWatermark("file_time", delay)
        .groupBy(window.alias("w"), "cuisine")
        .agg(*counters())
    )
    return found.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cuisine", *STAT_COLUMNS
    )


class ClosedWindows:
    """``foreachBatch`` handler for :func:`watermarked_window_counters` in
    append mode: every micro-batch holds whole closed windows, each finished
    and written to ``<result_dir>/window=<start epoch second>``."""

    def __init__(self, result_dir: str, finish: Finish):
        self.result_dir = result_dir.rstrip("/")
        self.finish = finish

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        closed = batch.persist()
        try:
            keys = sorted(
                (r["k"], r["e"])
                for r in closed.select(
                    F.unix_seconds("window_start").alias("k"), F.unix_seconds("window_end").alias("e")
                ).distinct().collect()
            )
            for key, end in keys:
                window = closed.where(F.unix_seconds("window_start") == key).select("cuisine", *STAT_COLUMNS)
                out = self.finish(window, scope_profile(window)).select(
                    F.timestamp_seconds(F.lit(key)).alias("window_start"),
                    F.timestamp_seconds(F.lit(end)).alias("window_end"),
                    "*",
                )
                out.write.mode("overwrite").parquet(f"{self.result_dir}/window={key}")
        finally:
            closed.unpersist()


class LateRowsDropped(RuntimeError):
    """Reviews came after their window had closed and were not counted."""


def _stop_if_rows_were_dropped(query: StreamingQuery) -> None:
    dropped = {
        p["batchId"]: sum(state["numRowsDroppedByWatermark"] for state in p["stateOperators"])
        for p in query.recentProgress
    }
    if any(dropped.values()):
        query.stop()
        batches = ", ".join(str(b) for b, n in dropped.items() if n)
        raise LateRowsDropped(
            f"{sum(dropped.values())} cuisine counters of closed windows were dropped in micro-batch {batches}; "
            "allow a longer delay, or use TimeWindows, which counts late files in the open window"
        )


@contextmanager
def shuffle_parts(spark: SparkSession, count: int | None) -> Iterator[None]:
    """Let the session's shuffles have ``count`` parts for a while (None: as many as before)."""
    parts = "spark.sql.shuffle.partitions"
    before = spark.conf.get(parts)
    spark.conf.set(parts, str(count or before))
    try:
        yield
    finally:
        spark.conf.set(parts, before)


def _start_available(writer: DataStreamWriter, spark: SparkSession, state_partitions: int | None) -> StreamingQuery:
    """Start a run over what is available now, its state in ``state_partitions`` parts."""
    with shuffle_parts(spark, state_partitions):
        return writer.trigger(availableNow=True).start()


def run_watermarked(
    counters: DataFrame, handler: ClosedWindows, checkpoint_dir: str, state_partitions: int | None = None
) -> StreamingQuery:
    """Run watermarked window counters over every available file (append mode).

    Spark drops what belongs to windows that the watermark has closed.  The count of it is
    read every second while the stream runs; the first loss stops it with
    :class:`LateRowsDropped`.  ``state_partitions`` is that of :func:`run_available`.
    """
    writer = (
        counters.writeStream.outputMode("append").foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    )
    query = _start_available(writer, counters.sparkSession, state_partitions)
    while not query.awaitTermination(1):
        _stop_if_rows_were_dropped(query)
    _stop_if_rows_were_dropped(query)
    return query


# --- runners --------------------------------------------------------------------------


def run_available(
    stream: DataFrame,
    handler,
    checkpoint_dir: str,
    name: str | None = None,
    input_ended: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Process every file available now, batch by batch, then stop.

    With ``input_ended`` (no more files will come) handlers that hold open
    scopes (time windows) close them; pass ``False`` for a stop that will be
    resumed from the checkpoint.

    ``state_partitions`` sets in how many parts Spark keeps the state of a new stream
    (default: the session's shuffle partitions).  Every micro-batch commits each part, so
    many parts make small batches slow; a resumed stream keeps the number it began with.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    if name:
        writer = writer.queryName(name)
    query = _start_available(writer, stream.sparkSession, state_partitions)
    query.awaitTermination()
    if input_ended and hasattr(handler, "flush"):
        handler.flush()
    return query


def start_every(stream: DataFrame, handler, checkpoint_dir: str, interval: str = "3 seconds") -> StreamingQuery:
    """Start a micro-batch at a fixed processing-time interval."""
    return (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(processingTime=interval)
        .start()
    )


def run_bounded(stream: DataFrame, handler, checkpoint_dir: str, interval: str = "3 seconds") -> StreamingQuery:
    """Start the stream, process every available file, and stop it; the
    session stays usable."""
    query = start_every(stream, handler, checkpoint_dir, interval)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return query
