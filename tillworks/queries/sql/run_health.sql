select i.id as invocation_id, i.command, i.target_name, i.created_at as started_at,
    count(*) filter (resource_type = 'model') as model_count,
    count(*) filter (resource_type = 'model' and status = 'success') as model_success_count,
    count(*) filter (resource_type = 'model' and status = 'error') as model_error_count,
    count(*) filter (resource_type = 'test') as test_count,
    count(*) filter (resource_type = 'test' and status = 'pass') as test_pass_count,
    count(*) filter (resource_type = 'test' and status = 'fail') as test_fail_count,
    count(*) filter (resource_type = 'test' and status = 'warn') as test_warn_count,
    coalesce(sum(execution_time), 0) as total_seconds, max(r.created_at) as finished_at,
    count(*) filter (resource_type in ('model', 'snapshot', 'seed') and status = 'error') = 0
        as is_successful
from (select id, invocation.* from raw_records where kind = 'invocation') i
left join (select run_result.* from raw_records where kind = 'run_result') r
    on r.invocation_id = i.id
group by all
