select test_unique_id, model_unique_id, test_name, test_type, upper(severity) as severity, status,
    coalesce(failures, 0) as failures, created_at as last_run_at,
    status = 'fail' as is_failing, status = 'warn' as is_warning
from (select id, test_result.* from raw_records where kind = 'test_result')
where model_unique_id in (
    select id from raw_lookups where kind = 'model' and model.package_name = 'shop'
)
qualify row_number() over (
    partition by test_unique_id order by created_at desc nulls last, id desc
) = 1
