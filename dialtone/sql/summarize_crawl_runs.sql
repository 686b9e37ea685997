-- per run: outcome counts, numbers captured and elapsed seconds
SELECT run_id,
       CAST(count(*) AS BIGINT) AS processed,
       CAST(count(*) FILTER (WHERE status = 'success') AS BIGINT) AS succeeded,
       CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE status = 'skipped_recent') AS BIGINT) AS skipped_recent,
       CAST(sum(coalesce(numbers, 0)) AS BIGINT) AS numbers,
       CAST(epoch_us(max(coalesce(finished_at, started_at))) - epoch_us(min(started_at)) AS DOUBLE) / 1000000.0 AS elapsed_seconds
FROM fetch_runs GROUP BY run_id
