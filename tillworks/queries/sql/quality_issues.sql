select * from ${latest_test_results} where status in ('fail', 'warn')
