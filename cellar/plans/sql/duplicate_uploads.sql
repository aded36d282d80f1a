SELECT arg_min(upload_id, (received_at, upload_id)) AS first_upload_id, winery_id,
       count(*)::BIGINT AS copies, list_sort(list(upload_id)) AS upload_ids,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM sample_uploads
GROUP BY winery_id, file_name, body
HAVING count(*) >= 2
