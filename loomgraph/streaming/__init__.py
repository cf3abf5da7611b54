"""Structured Streaming versions of the incremental loads.

Purchase lines and member change records arrive as files in a landing
folder.  Jobs read them with ``readStream`` and keep their progress in a
checkpoint folder, so a stopped job resumes where it left off:

* append-only outputs (staging, watermarked windows, the redelivery filter) use
  the file sink, whose own log makes each micro-batch land exactly once;
* writes into the graph (appended and merged edges, member upserts, running day
  totals) run per micro-batch with ``foreachBatch`` and commit through the graph
  store's log, tagged with checkpoint and batch id, so a replayed batch is skipped.
"""
