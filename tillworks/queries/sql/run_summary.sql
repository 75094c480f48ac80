select count(*) as runs, avg(is_successful::int) as run_success_rate,
    count(*) filter (not is_successful) as failed_runs, avg(total_seconds) as avg_run_seconds
from ${run_health}
