-- Each status of each operation with the time it began and the next strictly later one.
WITH seen AS (
    SELECT DISTINCT operation_id, status, transaction_dt FROM payments
    WHERE operation_id IS NOT NULL AND status IS NOT NULL AND transaction_dt IS NOT NULL
)
SELECT *, valid_to IS NULL AS is_current
FROM (
    SELECT operation_id, status, transaction_dt AS valid_from,
           (SELECT min(later.transaction_dt) FROM seen later
            WHERE later.operation_id = seen.operation_id AND later.transaction_dt > seen.transaction_dt) AS valid_to
    FROM seen
)
