-- uses: clean_operations, timed_operations
SELECT c.* REPLACE (done_at AS operation_time), if(c.operation_id <> '', count(*) OVER same_id, 1) AS copies
FROM clean_operations c JOIN timed_operations t ON c.record_id = t.record_id
WINDOW same_id AS (PARTITION BY c.operation_id)
QUALIFY coalesce(c.operation_id, '') = '' OR c.record_id = min(c.record_id) OVER same_id
