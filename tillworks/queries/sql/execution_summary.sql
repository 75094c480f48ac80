select count(*) as executions, count(distinct model_unique_id) as models,
    avg(is_successful::int) as success_rate, avg(execution_seconds) as avg_seconds
from ${model_executions}
