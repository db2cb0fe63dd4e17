-- Current registration of every (application, executor) in the inventory.
WITH rows AS (SELECT DISTINCT * FROM executor_inventory),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY application_id, executor_id
                               ORDER BY registered_at DESC, host_name DESC, application_name DESC NULLS LAST) AS r,
         count(*) OVER (PARTITION BY application_id, executor_id) AS registrations
  FROM rows
)
SELECT application_id, executor_id, host_name, application_name, cores, registered_at, registrations
FROM ranked WHERE r = 1
