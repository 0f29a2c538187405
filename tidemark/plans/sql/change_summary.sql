SELECT snapshot_id, n_rows, unchanged, corrected, new, deleted, new_ambiguous, deleted_ambiguous
FROM summary
