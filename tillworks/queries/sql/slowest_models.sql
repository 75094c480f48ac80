select model_name, count(*) as executions, avg(execution_seconds) as avg_seconds,
    max(execution_seconds) as max_seconds, count(*) filter (status = 'error') as error_count,
    coalesce(sum(rows_affected), 0)::bigint as rows_affected,
    row_number() over (order by avg(execution_seconds) desc nulls last, model_name) as slowness_rank
from ${model_executions}
where model_name is not null
group by model_name
