with first_run as (
    with raw_web_events as (select * from main.raw_web_events where loaded_at < '2025-05-01')
    select * from ${data_test_run}
    where check_name like 'event%'
)
select latest.check_name, latest.check_type, upper(latest.severity) as severity, latest.status,
    latest.failures,
    if(earlier.check_name is null, timestamp '2025-05-01', timestamp '2025-06-16') as last_run_at,
    latest.status = 'fail' as is_failing, latest.status = 'warn' as is_warning,
    if(earlier.check_name is null, 1, 2)::bigint as runs_recorded,
    earlier.status as previous_status, earlier.failures as previous_failures
from ${data_test_run} latest
left join first_run earlier on earlier.check_name = latest.check_name
