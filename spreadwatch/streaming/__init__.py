"""Structured Streaming jobs: the same operators, run on each increment.

Sinks are written so that a replayed micro-batch changes nothing: either
the batch writes into its own folder (``batch_id=N``), skipped when that
folder is already committed, or the append is preceded by an anti-join
against what is already stored.
Progress lives in the checkpoint folder each job is given.
"""
