WITH queue AS (
    SELECT *, row_number() OVER (ORDER BY modified_at, batch_path)::INT AS queue_no
    FROM landing_batches ANTI JOIN load_audit ON id = batch_path
), audited AS (
    SELECT modified_at FROM landing_batches SEMI JOIN load_audit ON id = batch_path
)
SELECT batch_path, queue_no,
    ceil(queue_no / 3)::INT AS run_no,
    EXISTS (FROM audited WHERE audited.modified_at > queue.modified_at) AS overtaken,
    (SELECT count(*) FROM landing_files f WHERE f.batch_path = queue.batch_path) AS files
FROM queue
