SELECT id, date_, process__id, load_date FROM load_audit
UNION ALL
SELECT batch_path, strftime(modified_at, '%Y-%m-%d'),
    '00000000-0000-1000-8000-000000000001', '2025-05-01 06:00:00'
FROM landing_batches ANTI JOIN load_audit ON id = batch_path
