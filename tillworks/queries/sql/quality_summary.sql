select count(*) as tests, count(*) filter (status = 'pass') / nullif(count(*), 0) as test_pass_rate,
    count(*) filter (is_failing) as failing_tests, count(*) filter (is_warning) as warning_tests
from ${latest_test_results}
