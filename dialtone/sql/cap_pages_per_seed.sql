-- toll-free and global result pages up to page 3
SELECT snap_id, url, page_no FROM page_snapshots
WHERE source = 'tn_search' AND meta['type'] IN ('tollfree', 'global') AND page_no <= 3
