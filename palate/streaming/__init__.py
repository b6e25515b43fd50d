"""Structured Streaming jobs.

Sources are Spark's file stream source (one or more new files per
micro-batch, in modification-time order).  The analysis of a scope needs a
mean over all of its cuisines and a total order, which Spark does not allow
inside a streaming plan, so every job finishes its scopes in ``foreachBatch``:
the callback only builds DataFrame plans, and rows stay in the executors.

Progress is Spark's checkpoint (offsets and commit logs).  Job state that must
outlive a batch -- per-batch counters of open windows, running totals, the
arrival clock -- lives in small Parquet tables next to it, and every write of
batch ``b`` replaces exactly what an earlier attempt of ``b`` wrote, so a batch
re-run after a failure leaves the same output as one clean run.
"""
