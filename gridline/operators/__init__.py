"""Row-level operators: keyed merges, deletes, replays of many batches, ranking and history."""
