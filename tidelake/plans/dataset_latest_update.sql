-- Newest update per tenant and dataset, with update count and last arrival.
SELECT tenant_id, dataset, update_id, updated_ts, producer, updates, last_arrived_ts FROM (
  SELECT *, count(*) OVER (PARTITION BY tenant_id, dataset) AS updates,
         max(arrived_ts) OVER (PARTITION BY tenant_id, dataset) AS last_arrived_ts,
         row_number() OVER (PARTITION BY tenant_id, dataset ORDER BY updated_ts DESC, update_id DESC) AS rn
  FROM dataset_updates
) WHERE rn = 1
