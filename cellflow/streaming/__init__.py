"""Structured Streaming versions of the incremental jobs.

Inputs are read with the file stream source; progress and aggregation state live in the query's
checkpoint, so a stopped job resumes where it left off. Each micro-batch writes only the rows it
changed into its own ``batch_id=<n>`` folder, overwriting that folder if the batch is replayed
after a failure (idempotent, exactly-once output). Readers resolve the table by taking, per key,
the row of the latest batch, the newest by its own time stamp, or the sum over all batches (merge on
read). Streams of requests, which are redelivered, keep the ids of all requests in a stored table, not in
the query's state.
"""
