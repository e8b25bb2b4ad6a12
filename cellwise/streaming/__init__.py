"""Structured Streaming jobs over files arriving in a landing folder.

Every job reads the landing folder as a file stream (oldest files first),
keeps its progress in a checkpoint folder, and writes through a sink that
makes a restart neither lose nor repeat rows:

* append-only results use the file sink, whose commit log makes each
  micro-batch's files visible exactly once;
* results that change (totals, current state) are merged in
  ``foreachBatch`` with idempotent table merges keyed on the batch id.

``run`` starts a job and processes everything available, then stops; call
it again with the same checkpoint to continue after new files land.
"""
