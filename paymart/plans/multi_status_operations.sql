-- Operations staged under two or more distinct statuses.
SELECT operation_id,
       list_sort(list_distinct(list(status))) AS statuses,
       CAST(COUNT(*) AS BIGINT) AS n_rows,
       coalesce(bool_or(status = 'done'), false) AS has_done
FROM payments
WHERE operation_id IS NOT NULL
GROUP BY operation_id
HAVING COUNT(DISTINCT status) >= 2
