-- One row per batch_id: the write with the latest logged_at.
SELECT batch_id, dag_id, run_id, strategy, target_rows_before, target_rows_after, status, started_at, finished_at, notes
FROM batch_log_entries
QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY logged_at DESC) = 1
