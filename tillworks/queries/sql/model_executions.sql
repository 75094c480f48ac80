select r.id as model_execution_id, invocation_id, unique_id as model_unique_id, name as model_name,
    m.model.schema_name as schema_name, status, execution_time as execution_seconds, rows_affected,
    created_at as executed_at, status = 'success' as is_successful, status = 'error' as is_error
from (select id, run_result.* from raw_records where kind = 'run_result') r
join raw_lookups m on m.kind = 'model' and m.id = r.unique_id
where resource_type = 'model' and m.model.package_name = 'shop'
