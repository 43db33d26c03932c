"""Structured Streaming jobs: message state from the attempt log, run completion, retry
timers, rolling throughput, continuous contact landing and rollup refresh.

Every job reads a landing folder as a file stream and writes its results, and the state
it goes on from, through ``foreachBatch`` into folders keyed by batch id, so a restarted
micro-batch overwrites its own output instead of doubling it.
"""
