-- crawl history with the fetch outcomes that count as crawled
WITH marks AS (
  SELECT task, crawl_key, last_crawled AS t, meta, 0 AS from_fetch, entry_id AS id FROM crawl_log
  UNION ALL
  SELECT task, url, coalesce(finished_at, started_at), MAP {'numbers': CAST(numbers AS VARCHAR), 'run': run_id}, 1, outcome_id
  FROM fetch_runs
  WHERE (task = 'category_crawl' AND status = 'success') OR (task = 'local_search' AND status = 'success' AND numbers > 0)
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY task, crawl_key ORDER BY t DESC, from_fetch DESC, id DESC) AS rn,
         min(t) OVER (PARTITION BY task, crawl_key) AS first_t
  FROM marks
)
SELECT task, crawl_key, t AS last_crawled, meta, first_t AS created_at, t AS updated_at FROM r WHERE rn = 1
