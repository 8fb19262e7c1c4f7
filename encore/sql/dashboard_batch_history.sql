-- The five latest batches of the folded log with published fact and bridge counts.
WITH log AS (
    SELECT * FROM batch_log_entries
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY logged_at DESC) = 1
)
SELECT batch_id, coalesce(dag_id, 'manual') AS dag_id, coalesce(run_id, batch_id) AS run_id, status,
       coalesce(TRY_CAST(json_extract_string(target_rows_after, '$.fact_track_artist') AS BIGINT), 0) AS rows_fact_track_artist,
       coalesce(TRY_CAST(json_extract_string(target_rows_after, '$.fact_grammy_award') AS BIGINT), 0) AS rows_fact_grammy_award,
       coalesce(TRY_CAST(json_extract_string(target_rows_after, '$.bridge_award_artist') AS BIGINT), 0) AS rows_bridge_award_artist
FROM log
ORDER BY started_at DESC, batch_id DESC
LIMIT 5
